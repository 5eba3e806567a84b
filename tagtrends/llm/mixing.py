"""Mixing sources to target weights with hash-threshold histograms.

Every document gets a fixed point in a hash space of 36 bits.  Taking a share
of a source means taking its documents below a threshold, so no document is
ever sorted or compared with another one, reruns agree, and a larger budget
always contains the documents of a smaller one.

The threshold is found by histograms of document sizes per source: first over
4096 wide hash buckets, then only over the bucket in which the budget ends,
divided into 4096 again, and so on.  The histograms are partially aggregated
sums, so a source that holds most documents costs no task more than others.

Budgets: sources are put in order (by code point, null last) and weigh as
``weights`` says, repeating.  Together they get the total of all sizes.  No
source gets more than ``max_repeats`` times its own size; what it cannot use
goes to the others by weight.  A source whose target exceeds its size has its
documents repeated.

Defined results: a null text has size 0; documents of size 0 are never taken
for their words but follow their hash like others; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.llm.joins import join_small
from tagtrends.operators.lineage import cut

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# The hash space has LEVELS digits of DIGIT_BITS bits.
DIGIT_BITS = 12
LEVELS = 3


def word_count(text: Column | str) -> Column:
    """Number of words: longest runs without blanks and ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """One row per source: ``source_size``, ``target``, whole ``copies`` and the ``rest``.

    The windows run over one row per source, never over documents.  With the
    sources in order of their limit per weight, those that reach their limit
    come first; the others share what is left at one common rate per weight.
    """
    totals = sized.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    named = Window.orderBy(F.col("_source").isNull(), "_source")
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), "_place").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    return (
        totals.withColumn("_place", F.row_number().over(named))
        .withColumn("_weight", F.get(F.array(*map(F.lit, weights)), (F.col("_place") - 1) % len(weights)))
        .withColumn("_limit", max_repeats * F.col("source_size"))
        .withColumn("_left", F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(filling), F.lit(0)))
        .withColumn("_rate", F.col("_left") / (F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(filling), F.lit(0))))
        .withColumn("_full", F.col("_limit") <= F.col("_rate") * F.col("_weight"))
        .withColumn("_common", F.max(F.when(~F.col("_full"), F.col("_rate"))).over(whole))
        .withColumn("target", F.when(F.col("_full"), F.col("_limit").cast("double")).otherwise(F.col("_common") * F.col("_weight")))
        .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
        .select("_source", "source_size", "target", "copies", "rest")
    )


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Adds ``threshold`` to ``budgets``: below it lies close to ``rest`` of a source's size.

    ``sized`` has ``_source``, ``_size`` and ``_point``.  Each level sums
    sizes by the next digit of the hash, only for documents that share the
    digits found so far, and keeps the digit in which the budget ends.
    """
    found = budgets.withColumn("threshold", F.lit(0).cast("long")).withColumn("_open", F.col("rest"))
    for level in range(1, LEVELS + 1):
        shift = DIGIT_BITS * (LEVELS - level)
        inside = attach(sized, found.select("_source", "threshold")).filter(
            F.shiftright("_point", shift + DIGIT_BITS) == F.shiftright("threshold", shift + DIGIT_BITS)
        )
        sums = inside.groupBy("_source", F.shiftright("_point", shift).alias("_digit")).agg(F.sum("_size").alias("_here"))
        upward = Window.partitionBy("_source").orderBy("_digit")
        ends = (
            sums.withColumn("_below", F.sum("_here").over(upward) - F.col("_here"))
            .join(found.select(F.col("_source").alias("_owner"), "_open"), F.col("_source").eqNullSafe(F.col("_owner")))
            .filter(F.col("_below") <= F.col("_open"))
            .groupBy("_source")
            .agg(F.max(F.struct("_digit", "_below", "_here")).alias("_end"))
            .select(F.col("_source").alias("_owner"), "_end")
        )
        found = cut(
            found.join(ends, F.col("_source").eqNullSafe(F.col("_owner")), "left")
            .withColumn("threshold", F.coalesce(F.shiftleft(F.col("_end._digit"), shift), "threshold"))
            .withColumn("_open", F.col("_open") - F.coalesce("_end._below", F.lit(0)))
            .withColumn("_last", F.coalesce("_end._here", F.lit(0)))
            .drop("_owner", "_end")
        )
        if level < LEVELS:
            found = found.drop("_last")
    # The last bucket holds a document or few: in if that comes closer.
    closer = (F.col("_open") > 0) & (F.col("_last") <= 2 * F.col("_open"))
    threshold = F.when(F.col("rest") > 0, F.col("threshold") + F.when(closer, 1).otherwise(0)).otherwise(0)
    return found.withColumn("threshold", threshold).drop("_open", "_last")


def attach(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Joins ``per_source`` to ``rows`` on ``_source``, where null equals null."""
    named = per_source.withColumnRenamed("_source", "_owner")
    return join_small(rows, named, F.col("_source").eqNullSafe(F.col("_owner"))).drop("_owner")


def hash_point(key: str) -> Column:
    """A row's place in the hash space."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - DIGIT_BITS * LEVELS)


def mix_budgets(
    df: DataFrame,
    key: str,
    source: str,
    size: Column,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> tuple[DataFrame, DataFrame]:
    """The rows' keys, sources, sizes and points, and one row per source with its share of the mix."""
    sized = cut(df.select(F.col(key).alias("_key"), F.col(source).alias("_source"), size.alias("_size"), hash_point(key).alias("_point")))
    return sized, hash_thresholds(sized, cut(source_targets(sized, weights, max_repeats)))


def copies_taken(point: Column) -> Column:
    """How often the mix takes a row with its source's budget, from 0 to ``max_repeats``."""
    return F.col("copies") + (point < F.col("threshold")).cast("long")


def mix(df: DataFrame, key: str, source: str, size: Column) -> DataFrame:
    """The rows of ``df`` that the mix takes, each as often as it takes them.

    Only the table of sources is joined to the rows, so texts stay in place.
    """
    _, budgets = mix_budgets(df, key, source, size)
    rows = df.select(F.struct("*").alias("_row"), F.col(source).alias("_source"), hash_point(key).alias("_point"))
    taken = F.sequence(F.lit(1).cast("long"), copies_taken(F.col("_point")))
    chosen = attach(rows, budgets).filter(copies_taken(F.col("_point")) > 0)
    return chosen.select("_row", F.explode(taken)).select("_row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized, budgets = mix_budgets(documents, "doc_id", "source", word_count("text"))
    return attach(sized, budgets).select(
        F.col("_key").alias("doc_id"),
        F.col("_size").alias("size"),
        "source_size",
        "target",
        (copies_taken(F.col("_point")) * F.col("_size")).alias("taken"),
    )

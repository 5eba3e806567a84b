"""Comparing and merging tables keyed by columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.operators.lineage import cut
from tagtrends.sinks.catalog import read_existing


def reconcile_tables(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts of rows found only in ``left`` and only in ``right``.

    A row matches when the other side has a row equal on every listed
    column; NULL equals nothing, so a row with a NULL in a listed column is
    always unmatched, and repeats of a matched row are matched too.  Each
    side is first reduced to a count per distinct key (partially aggregated,
    so a key repeated a huge number of times costs one row per task), and
    only those counts are joined.
    """
    cols = list(columns)

    def counted(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        has_null = F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()
        keyed = df.select(*cols, has_null.alias("_null"))
        per_key = keyed.filter(~F.col("_null")).groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
        nulls = keyed.agg(F.count_if(F.col("_null")).alias(f"{name}_nulls"))
        return per_key, nulls

    lk, ln = counted(left, "_l")
    rk, rn = counted(right, "_r")
    joined = lk.join(rk, cols, "full_outer").agg(
        F.coalesce(F.sum(F.when(F.col("_r").isNull(), F.col("_l"))), F.lit(0)).alias("keys_left"),
        F.coalesce(F.sum(F.when(F.col("_l").isNull(), F.col("_r"))), F.lit(0)).alias("keys_right"),
    )
    totals = joined.select(
        "keys_left", "keys_right", ln.scalar().alias("nl"), rn.scalar().alias("nr")
    )
    return totals.select(
        (F.col("keys_left") + F.col("nl")).cast("bigint").alias("only_left"),
        (F.col("keys_right") + F.col("nr")).cast("bigint").alias("only_right"),
    )


def accept_by_year(published: DataFrame, expected: DataFrame, keys: Sequence[str], values: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """Per year of ``date``: rows of both tables that match, and those found on one side only.

    Rows match when their keys are equal and each of the ``values`` agrees
    within ``tolerance``, relatively.  NULL equals nothing, so a row with a
    NULL is unmatched.  The keys must identify a row on each side.
    """
    sides = [df.select(*keys, F.struct(*values).alias(name)) for df, name in ((published, "_p"), (expected, "_e"))]
    both = sides[0].join(sides[1], list(keys), "full_outer")
    near = F.lit(True)
    for value in values:
        a, b = F.col("_p")[value], F.col("_e")[value]
        near = near & (F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)))
    near = F.coalesce(near, F.lit(False))
    return both.groupBy(F.floor(F.col("date") / 10000).cast("int").alias("year")).agg(
        F.count_if(near).alias("matched"),
        F.count_if(F.col("_p").isNotNull() & ~near).alias("only_published"),
        F.count_if(F.col("_e").isNotNull() & ~near).alias("only_expected"),
    )


def changed_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str], tolerances: dict[str, float], partition: str = "year", buckets: int = 256
) -> DataFrame:
    """Every row that was added, removed or changed between two states of a table, with its values on both sides.

    ``keys`` identify a row, NULL being a key like any other.  Of the measures
    in ``tolerances``, numbers that agree within that relative tolerance are
    the same, and so are two NULLs.  ``change`` is ``added``, ``removed`` or
    ``changed``; ``before_`` and ``after_`` columns are NULL where the row is
    absent.

    First each side is reduced to checksums by partition and hash bucket of
    the key, which depend neither on the order of the rows nor on the files
    they are in.  Only partitions with a difference are read again, and only
    rows of differing buckets are shuffled and joined.
    """
    measures = list(tolerances)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("_bucket")

    def checksums(df: DataFrame, name: str) -> DataFrame:
        row = [F.bit_xor(F.xxhash64(*keys, *measures, F.lit(seed))) for seed in (0, 1)]
        return df.groupBy(partition, bucket).agg(F.struct(F.count(F.lit(1)), *row).alias(name))

    sums = checksums(before, "_old").join(checksums(after, "_new"), [partition, "_bucket"], "full_outer")
    differing = sums.filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(partition, "_bucket")
    differing = cut(differing)
    partitions = [row[0] for row in differing.select(partition).distinct().collect()]

    def side(df: DataFrame, name: str) -> DataFrame:
        some = df.filter(F.col(partition).isin(partitions)).withColumn("_bucket", bucket)
        return some.join(differing, [partition, "_bucket"], "left_semi").select(
            F.struct(*keys).alias("_key"), F.struct(partition, *measures).alias(name)
        )

    both = side(before, "_old").join(side(after, "_new"), "_key", "full_outer")
    same = F.lit(True)
    for measure, tolerance in tolerances.items():
        a, b = F.col("_old")[measure], F.col("_new")[measure]
        near = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
        same = same & (a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~same, "changed")
    return both.withColumn("change", change).filter("change IS NOT NULL").select(
        F.coalesce(F.col("_new")[partition], F.col("_old")[partition]).alias(partition),
        *[F.col("_key")[key].alias(key) for key in keys],
        "change",
        *[F.col(side)[measure].alias(f"{name}_{measure}") for name, side in (("before", "_old"), ("after", "_new")) for measure in measures],
    )


def merge_latest(
    stored: DataFrame | None, batch: DataFrame, key: str = "id", order: str = "exported_at"
) -> DataFrame:
    """Merge a batch into a table holding the latest row per ``key``.

    For each key the row with the greatest ``order`` wins, wherever it came
    from, so an older incoming row never replaces a stored one, any batch
    order or grouping gives the same table, and replaying a batch changes
    nothing.  A max over ``struct(order, ...)`` is partially aggregated, so
    a key with very many rows is reduced before the shuffle.
    """
    rows = batch if stored is None else stored.unionByName(batch)
    others = [c for c in rows.columns if c not in (key, order)]
    latest = rows.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_row"))
    return latest.select(key, *[F.col("_row")[c].alias(c) for c in [order, *others]]).select(*rows.columns)


def merge_into_latest(folder: str, batch: DataFrame, key: str = "id", order: str = "exported_at") -> None:
    """Merge a batch into the table of latest rows that is kept in ``folder``; :func:`read_latest` reads it.

    Of the stored rows only ``key`` and ``order`` are read, and only rows
    newer than the stored ones are written, beside them.  The cost of many
    batches therefore follows their own size, not the table's each time, and
    replaying a batch writes no row.
    """
    newest = merge_latest(None, batch, key, order)
    stored = read_existing(batch.sparkSession, folder)
    if stored is not None:
        known = stored.groupBy(key).agg(F.max(order).alias("_known"))
        newer = F.col("_known").isNull() | (F.col(order) > F.col("_known"))
        newest = newest.join(known, key, "left").filter(newer).select(*batch.columns)
    newest.write.mode("append").parquet(folder)


def read_latest(spark: SparkSession, folder: str, key: str = "id", order: str = "exported_at") -> DataFrame:
    """The latest row of each ``key`` in the table that :func:`merge_into_latest` keeps."""
    return merge_latest(None, spark.read.parquet(folder), key, order)

"""How many distinct plot keywords any span of months used, from stored monthly summaries.

A month's summary is a HyperLogLog sketch of the keyword ids of its films.
Sketches of several months, or of the same month from several deliveries, can
be united without the films.  A repeated record changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.functions import tags as T
from tagtrends.operators.lineage import checkpoint_dir
from tagtrends.plans.films import read_films, with_measures
from tagtrends.plans.latest import distinct_tag_rows

# Sketches have 2 ** PRECISION registers: a standard error of about 0.8%, in 8 to 16 KB at most.
PRECISION = 14


def monthly_keywords(films: DataFrame) -> DataFrame:
    """One row per release ``month`` with the ``sketch`` of its keyword ids."""
    dated = with_measures(films.select("release_date", "keywords")).filter(F.col("day").isNotNull())
    rows = distinct_tag_rows(dated.withColumn("month", F.trunc("day", "month")), T.KEYWORDS, ["month"])
    return rows.groupBy("month").agg(F.hll_sketch_agg("keyword_id", PRECISION).alias("sketch"))


def united(summaries: DataFrame) -> DataFrame:
    """One summary per month from any number of them, such as those of several deliveries."""
    return summaries.groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch"))


def keyword_reach(summaries: DataFrame, spans: Sequence[int] = (1, 12, 120)) -> DataFrame:
    """Estimated distinct keywords of the ``spans`` (in months) that end with each month.

    Months run from the first to the last summary without gaps; a span
    without keywords has 0.  A long span is put together from the longest
    shorter one that divides it, so 120 months take 10 sketches, not 120.
    """
    lengths = sorted(set(spans))
    built = {1: summaries}
    for length in lengths:
        part = max(known for known in built if length % known == 0)
        if part < length:
            steps = F.explode(F.sequence(F.lit(0), F.lit(length - part), F.lit(part)))
            later = built[part].select("month", "sketch", steps.alias("step"))
            built[length] = united(later.select(F.add_months("month", F.col("step")).alias("month"), "sketch"))
    estimates = [
        built[length].select("month", F.lit(length).alias("span_months"), F.hll_sketch_estimate("sketch").alias("keywords"))
        for length in lengths
    ]
    found = estimates[0]
    for more in estimates[1:]:
        found = found.unionByName(more)
    ends = summaries.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first IS NOT NULL")
    months = ends.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    asked = months.select("month", F.explode(F.array(*map(F.lit, lengths))).alias("span_months"))
    return asked.join(found, ["month", "span_months"], "left").fillna(0, ["keywords"])


def keyword_reach_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores a summary per release month, then answers spans of 1, 12 and 120 months from these alone."""
    folder = f"{checkpoint_dir(spark)}/keyword-months-{uuid.uuid4().hex}"
    monthly_keywords(read_films(spark, tables_dir)).write.parquet(folder)
    return keyword_reach(spark.read.parquet(folder))

"""Weighted medians of everything up to a day, without sorting the records.

The records are summed up once per key, value and day.  The distinct values are
numbered in order, and the number of each median is found digit by digit: a
running histogram over the first digit tells in which range of numbers the
median of each day lies, one within that range gives the next digit, and so on.
A histogram has one row per day, so a key with very many records fills no task,
and the digits needed grow with the logarithm of the distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.operators.lineage import cut

DIGITS = 16


def _numbered(values: DataFrame, value: str) -> DataFrame:
    """The distinct values with their place in order, from 0, in ``_number``."""
    sorted_values = cut(values.distinct().orderBy(value).withColumn("_id", F.monotonically_increasing_id()))
    # The identifier holds the partition above the row's place in it.
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = sorted_values.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    return sorted_values.withColumn("_part", part).join(starts, "_part").select(value, (F.col("_start") + place).alias("_number"))


def running_median(rows: DataFrame, keys: Sequence[str], day: str, value: str, weight: str) -> DataFrame:
    """For each key and day that has a row: the weighted median ``median`` of its rows up to that day.

    The median is the smallest value whose rows and those of smaller values
    hold at least half of the weight.  Rows without a value or a weight above
    0 don't count; the median is NULL while there are no others.
    """
    sums = cut(rows.filter(F.col(value).isNotNull() & (F.col(weight) > 0)).groupBy(*keys, value, day).agg(F.sum(weight).alias("_n")))
    values = cut(_numbered(sums.select(value), value))
    numbered = sums.join(values, value)
    digits = 1
    while DIGITS**digits < values.count():
        digits += 1

    days = cut(rows.select(*keys, day).distinct())
    search = days.withColumns({"_range": F.lit(0).cast("long"), "_below": F.lit(0.0), "_half": F.lit(None).cast("double")})
    for position in reversed(range(digits)):
        number = F.floor(F.col("_number") / DIGITS**position)
        digit = number % DIGITS
        counts = [F.sum(F.when(digit == k, F.col("_n"))).alias(f"_{k}") for k in range(DIGITS)]
        histogram = numbered.groupBy(*keys, F.floor(number / DIGITS).alias("_range"), day).agg(*counts)
        so_far = Window.partitionBy(*keys, "_range").orderBy(day)
        running = F.array(*[F.coalesce(F.sum(f"_{k}").over(so_far), F.lit(0.0)) for k in range(DIGITS)])
        met = search.unionByName(histogram, allowMissingColumns=True).withColumn("_counts", running).filter("_below IS NOT NULL")
        total = F.aggregate("_counts", F.lit(0.0), lambda a, b: a + b)
        met = met.withColumn("_half", F.coalesce("_half", total / 2)).filter("_half > 0")

        def step(state: Column, count: Column) -> Column:
            """Passes a digit as long as the weight up to it stays below half."""
            upto = state["upto"] + count
            short = upto < F.col("_half")
            return F.struct(
                upto.alias("upto"),
                F.when(short, upto).otherwise(state["below"]).alias("below"),
                (state["digit"] + short.cast("int")).alias("digit"),
            )

        start = F.struct(F.col("_below").alias("upto"), F.col("_below").alias("below"), F.lit(0).alias("digit"))
        met = met.withColumn("_found", F.aggregate("_counts", start, step))
        search = met.select(*keys, day, (F.col("_range") * DIGITS + F.col("_found.digit")).alias("_range"), "_found.below", "_half")
        search = cut(search.withColumnRenamed("below", "_below"))
    found = search.join(values.withColumnRenamed("_number", "_range"), "_range").select(*keys, day, F.col(value).alias("median"))
    return days.join(found, [*keys, day], "left")

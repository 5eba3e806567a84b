"""Previous-row lookups that stay balanced when one key is huge.

``lag()`` over ``Window.partitionBy(key)`` puts every row of a key into one
task.  When one key can hold a large share of all rows (a film re-exported
constantly), that task becomes the whole job.  :func:`with_previous` splits
each key into buckets of its ordering column (for example the day of a
timestamp), takes the lag inside each bucket, and finds the predecessor of a
bucket's first row from a per-bucket aggregate, which is partially combined
before the shuffle.  Only the bucket summaries, one row per (key, bucket),
are ever windowed per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: str,
    order: str,
    bucket: Column,
    payload: Sequence[str],
    name: str = "prev",
) -> DataFrame:
    """Adds ``name``: a struct of ``order`` and ``payload`` of the previous row.

    Rows are ordered by ``order`` within ``key`` and the order values must be
    unique per key.  ``bucket`` must be monotone in ``order`` (such as
    ``to_date(order)``).  The first row of a key gets a NULL ``name``.
    """
    fields = [order, *payload]
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    in_bucket = Window.partitionBy(key, b).orderBy(order)
    staged = staged.withColumn("_lag", F.lag(F.struct(*fields)).over(in_bucket))

    last = staged.groupBy(key, b).agg(F.max(F.struct(*fields)).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy(b)
    carried = last.select(key, b, F.lag("_last").over(by_bucket).alias("_carry"))

    joined = staged.join(carried, [key, b], "left")
    return joined.withColumn(name, F.coalesce("_lag", "_carry")).drop(b, "_lag", "_carry")


def sums_before(df: DataFrame, keys: Sequence[str], order: str, bucket: Column, values: Sequence[str]) -> DataFrame:
    """For every ``order`` of each key: the sums of ``values`` over the key's rows with a smaller ``order``.

    Rows with the same ``order`` don't count for each other.  A sum is NULL
    where no earlier row has a value.  ``bucket`` must be monotone in
    ``order``: running sums go over the rows of a bucket and over whole
    buckets, so even a key with very many rows never fills one task.
    """
    b = "_bucket"
    totals = df.groupBy(*keys, order).agg(*[F.sum(v).alias(v) for v in values]).withColumn(b, bucket)
    inside = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    outside = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    whole = totals.groupBy(*keys, b).agg(*[F.sum(v).alias(v) for v in values])
    carried = whole.select(*keys, b, *[F.sum(v).over(outside).alias(f"_carried_{v}") for v in values])
    near = totals.select(*keys, order, b, *[F.sum(v).over(inside).alias(v) for v in values])

    def both(v: str) -> Column:
        return F.coalesce(F.col(v) + F.col(f"_carried_{v}"), F.col(v), F.col(f"_carried_{v}")).alias(v)

    return near.join(carried, [*keys, b]).select(*keys, order, *[both(v) for v in values])

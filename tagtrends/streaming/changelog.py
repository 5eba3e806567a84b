"""An idempotent table of keyed updates written by micro-batches.

A streaming aggregation in ``update`` mode emits, per micro-batch, the
current value of every key the batch touched.  :class:`Changelog` stores
each batch's emissions in its own ``batch_id=N`` partition, replacing that
partition if the batch runs again after a restart, and reads the table as
the last emission per key.  Together with the query's checkpoint (source
offsets and aggregation state) this gives exactly-once results without a
transactional table format.

So that reading the current state does not scan every batch ever written,
every ``snapshot_every`` batches the state is also written whole as a
snapshot (under ``_snapshots/upto=N``, which partition discovery of the
batch folders skips); a read combines the latest snapshot at or before the
requested batch with only the batch partitions after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
UPTO = "upto"


class Changelog:
    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int = 50):
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.snapshots = f"{path.rstrip('/')}/_snapshots"

    def write(self, updates: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's updates (replacing an earlier attempt)."""
        (
            updates.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            state = self.read(updates.sparkSession, batch_id)
            (
                state.withColumn(UPTO, F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(UPTO)
                .parquet(self.snapshots)
            )

    def _latest_snapshot(self, spark: SparkSession, upto: int | None) -> int | None:
        try:
            marks = spark.read.parquet(self.snapshots).select(UPTO)
        except AnalysisException:
            return None
        if upto is not None:
            marks = marks.filter(F.col(UPTO) <= upto)
        return marks.agg(F.max(UPTO)).first()[0]

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The last stored value of every key, optionally as of batch ``upto``.

        The per-key maximum by batch id is partially aggregated, so a key
        updated in many batches is reduced before the shuffle.
        """
        log = spark.read.parquet(self.path)
        if upto is not None:
            log = log.filter(F.col(BATCH) <= upto)
        values = [c for c in log.columns if c not in self.keys and c != BATCH]
        base = self._latest_snapshot(spark, upto)
        if base is not None:
            snapshot = (
                spark.read.parquet(self.snapshots)
                .filter(F.col(UPTO) == base)
                .drop(UPTO)
                .withColumn(BATCH, F.lit(base).cast("bigint"))
            )
            log = snapshot.unionByName(log.filter(F.col(BATCH) > base))
        last = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
        return last.select(*self.keys, *[F.col("_v")[c].alias(c) for c in values])

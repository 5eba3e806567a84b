"""Cutting the lineage of iterative jobs.

Iterative algorithms (graph label propagation, PageRank, breadth-first
search) rebuild their state from the previous iteration's; without cutting
the lineage the plan and the recomputation after a lost executor grow with
every round.  State is checkpointed reliably into the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster must be shared storage.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the session names one.  Only a local
    session without one gets a fresh temporary folder; on a cluster a
    machine-local folder would not survive a lost executor, so a missing
    setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tagtrends-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("Set spark.checkpoint.dir to a shared folder for iterative jobs.")


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the checkpoint folder and drop its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

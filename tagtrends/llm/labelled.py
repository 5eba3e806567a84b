"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts: crc32 of the key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def labelled_sample(
    documents: DataFrame, labels: DataFrame, key: str, label: str, rows_per_class: int
) -> tuple[DataFrame, dict[int, float]]:
    """Documents with a 0 or 1 in ``label``, at most ``rows_per_class`` of each, and class weights.

    Rows are chosen by a hash of their key, so the choice does not depend on
    storage order.  A class weight is the number of labelled rows that one
    sampled row of the class stands for.  Only the chosen keys and labels,
    which the parameter bounds, are sent to the executors.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_label"))
    counts = {row["_label"]: row["count"] for row in known.groupBy("_label").count().collect()}
    chosen = None
    for value in sorted(counts):
        some = known.filter(F.col("_label") == value).orderBy(F.xxhash64(key), key).limit(rows_per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    chosen = known if chosen is None else chosen
    weights = {value: max(1.0, count / rows_per_class) for value, count in counts.items()}
    return documents.join(F.broadcast(chosen), key), weights

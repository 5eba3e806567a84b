"""Comparing all members of a group with each other in blocks of bounded size.

Large groups are divided into blocks, and every pair of blocks is compared on
its own; small groups are packed together so that one call handles many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blocks_of(rows: DataFrame, name: str, member: str, size: int) -> DataFrame:
    """Puts each row into every pair of blocks (``_i`` <= ``_j``) of its bucket or group.

    ``_n`` members make ``ceil(_n / size)`` blocks, chosen by a hash; ``_mine``
    is the row's own block.  Almost all groups have one block and one pair.
    """
    count = F.ceil(F.col("_n") / size)
    others = F.sequence(F.lit(0).cast("long"), count - 1)
    return (
        rows.withColumn("_mine", F.pmod(F.xxhash64(member, name), count))
        .withColumn("_other", F.explode(others))
        .withColumn("_i", F.least("_mine", "_other"))
        .withColumn("_j", F.greatest("_mine", "_other"))
        .drop("_other", "_n")
    )


def packed(rows: DataFrame, name: str, size: int) -> DataFrame:
    """Adds ``_pack``, which brings whole pairs of blocks together in portions of about ``size`` rows."""
    packs = max(1, rows.count() // size)
    return rows.withColumn("_pack", F.pmod(F.xxhash64(name, "_i", "_j"), F.lit(packs)))


def local_roots(near: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row is connected with."""
    roots = np.arange(len(near))
    while True:
        seen = np.where(near, roots[None, :], len(near)).min(axis=1)
        moved = np.minimum(roots, seen)
        moved = moved[moved]
        if (moved == roots).all():
            return roots
        roots = moved


def each_group(table: pa.Table, name: str) -> Iterator[np.ndarray]:
    """Row numbers of every pair of blocks in a pack, in order of the member ids."""
    columns = [table[c].to_numpy() for c in ("_member", "_j", "_i", name)]
    order = np.lexsort(columns)
    keys = np.stack([column[order] for column in columns[1:]])
    cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    return iter(np.split(order, cuts))


def across(table: pa.Table, rows: np.ndarray) -> np.ndarray:
    """Which pairs of these rows are compared here: all within a block, else only those between two."""
    mine = table["_mine"].to_numpy()[rows]
    one_block = table["_i"][int(rows[0])].as_py() == table["_j"][int(rows[0])].as_py()
    allowed = np.ones((len(rows), len(rows)), bool) if one_block else mine[:, None] != mine[None, :]
    np.fill_diagonal(allowed, False)
    return allowed

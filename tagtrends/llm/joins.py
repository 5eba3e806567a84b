"""Joins with tables that are usually small but have no fixed size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows up to which a table of a few short columns is sent to every executor.
BROADCAST_ROWS = 100_000


def join_small(rows: DataFrame, small: DataFrame, on: str | Column, how: str = "inner") -> DataFrame:
    """Joins a materialised ``small`` table, broadcast only if it has few rows.

    A larger one is joined by a shuffle.  As both sides are then read as
    stored, adaptive execution can divide the partitions of frequent keys.
    """
    few = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(small) if few else small, on, how)


# A key carried by more than one in so many rows counts as common; there are always fewer common keys than this.
SHARE = 4096


def join_spread(rows: DataFrame, table: DataFrame, on: list[str], carried: str) -> DataFrame:
    """Inner join with ``table``, which holds every key once and in ``carried`` by how many of ``rows``.

    Both sides must be stored tables.  The common keys are fewer than
    :data:`SHARE`, so they are broadcast; all others are joined by a shuffle,
    where none of them can fill a task.
    """
    total = table.agg(F.sum(carried)).first()[0] or 0
    common = F.col(carried) * SHARE > total
    often, seldom = table.filter(common).drop(carried), table.filter(~common).drop(carried)
    rest = rows.join(F.broadcast(often.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(often), on).unionByName(rest.join(seldom, on))

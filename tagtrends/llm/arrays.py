"""Adding up large numpy arrays that tasks make from their share of the data."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Cells that travel together, and groups in which tasks are added up first.
BLOCK_CELLS = 1 << 14
FIRST_GROUPS = 64

_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("cells", pa.binary())])
_COLUMNS = "part int, block int, cells binary"


def _pack(part: int, block: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"part": part, "block": block, "cells": zlib.compress(cells.tobytes(), 1)}], schema=_SCHEMA)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, part, block = None, 0, 0
    for batch in batches:
        for row in batch.to_pylist():
            cells = np.frombuffer(zlib.decompress(row["cells"]), np.float32)
            total = cells.astype(np.float64) if total is None else total + cells
            part, block = row["part"], row["block"]
    yield _pack(part, block, total.astype(np.float32))


def summed_over_tasks(df: DataFrame, size: int, make: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of ``make(batches)``, a flat array of ``size`` cells, over all tasks that read ``df``.

    Each task sends its array in compressed blocks, without those that are
    all zero.  Blocks are added up in two steps, one at a time, so memory
    depends on ``size`` alone.  Sums are kept as 32-bit floats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = make(batches).astype(np.float32)
        part = TaskContext.get().partitionId() % FIRST_GROUPS
        for block, start in enumerate(range(0, size, BLOCK_CELLS)):
            if own[start : start + BLOCK_CELLS].any():
                yield _pack(part, block, own[start : start + BLOCK_CELLS])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _add(batches)

    parts = df.mapInArrow(run, _COLUMNS).groupBy("part", "block").applyInArrow(add, _COLUMNS)
    total = np.zeros(size, np.float32)
    for row in parts.groupBy("block").applyInArrow(add, _COLUMNS).select("block", "cells").toLocalIterator():
        start = row["block"] * BLOCK_CELLS
        total[start : start + BLOCK_CELLS] = np.frombuffer(zlib.decompress(row["cells"]), np.float32)
    return total

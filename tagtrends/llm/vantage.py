"""Nearest neighbours by inner product with vantage-point trees.

A vector gets one more coordinate that brings all vectors to the same length;
a query gets a zero there.  The largest inner product is then the smallest
distance, for which the triangle inequality holds.  Each shard of the vectors
becomes a tree: a node's points lie inside or outside the median distance from
its vantage point.  A side is skipped if, by the triangle inequality, it can't
hold anything nearer than what is known.  ``factor`` relaxes the rule: with 1
the search is exact, a larger one skips more and may miss neighbours.

Shards and blocks of queries meet pair by pair, so a task holds a bounded
number of both.  Each pair reports its nearest vectors, and the best of these
remain.

Defined results: vectors that are null, zero or not finite take no part;
with fewer candidates than asked for, all are returned; ties go to the smaller
id; rows that repeat an id are candidates of their own, but never of their id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrends.llm.vectors import matrix, usable

SHARD_ROWS = 16_384
QUERY_ROWS = 8_192
LEAF_ROWS = 512


@dataclass
class Node:
    """Points ``rows`` around ``vantage``; a leaf has no sides."""

    rows: np.ndarray
    vantage: int = -1
    radius: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


def grow(points: np.ndarray, rows: np.ndarray) -> Node:
    """The tree over ``rows`` of ``points``; the vantage point is far from the middle."""
    if len(rows) <= LEAF_ROWS:
        return Node(rows)
    from_first = ((points[rows] - points[rows[0]]) ** 2).sum(axis=1)
    vantage = int(rows[from_first.argmax()])
    distances = np.sqrt(((points[rows] - points[vantage]) ** 2).sum(axis=1))
    radius = float(np.median(distances))
    near = distances < radius
    if not near.any():
        return Node(rows)
    return Node(rows, vantage, radius, grow(points, rows[near]), grow(points, rows[~near]))


class Search:
    """The ``k`` largest inner products of many queries with the points of one tree."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, factor: float):
        lengths = (points**2).sum(axis=1)
        reach = lengths.max()
        self.points, self.ids, self.query_ids, self.k, self.factor = points, ids, query_ids, k, factor
        self.raised = np.concatenate([points, np.sqrt(np.maximum(reach - lengths, 0))[:, None]], axis=1)
        self.queries = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1)
        self.fixed = (queries**2).sum(axis=1) + reach
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1)
        self.visit(grow(self.raised, np.arange(len(points))), np.arange(len(queries)))

    def limits(self, some: np.ndarray) -> np.ndarray:
        """The distance that a point must not exceed to be among a query's nearest."""
        return np.sqrt(np.maximum(self.fixed[some] - 2 * self.scores[some, -1], 0)) + 1e-9

    def visit(self, node: Node, some: np.ndarray) -> None:
        if not len(some):
            return
        if node.inside is None:
            self.compare(node.rows, some)
            return
        gaps = np.sqrt(((self.queries[some] - self.raised[node.vantage]) ** 2).sum(axis=1)) - node.radius
        within = gaps < 0
        self.visit(node.inside, some[within])
        self.visit(node.outside, some[~within])
        open_ = self.factor * np.abs(gaps) <= self.limits(some)
        self.visit(node.outside, some[within & open_])
        self.visit(node.inside, some[~within & open_])

    def compare(self, rows: np.ndarray, some: np.ndarray) -> None:
        """Puts a leaf's points among the nearest of some queries; equal scores go by id."""
        products = np.einsum("qd,pd->qp", self.queries[some, :-1], self.points[rows])
        products[self.query_ids[some][:, None] == self.ids[rows][None, :]] = -np.inf
        better = np.flatnonzero(products.max(axis=1) >= self.scores[some, -1])
        products, some = products[better], some[better]
        scores = np.concatenate([self.scores[some], products], axis=1)
        found = np.concatenate([self.found[some], np.broadcast_to(rows, products.shape)], axis=1)
        names = np.where(found >= 0, self.ids[found], np.iinfo(np.int64).max)
        order = np.lexsort((names, -scores), axis=1)[:, : self.k]
        self.scores[some] = np.take_along_axis(scores, order, axis=1)
        self.found[some] = np.take_along_axis(found, order, axis=1)

    def table(self) -> pa.Table:
        query, place = np.nonzero(self.scores > -np.inf)
        return pa.table(
            {
                "query_id": self.query_ids[query],
                "id": self.ids[self.found[query, place]],
                "score": self.scores[query, place],
            }
        )


def nearest(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that is a query, itself excluded.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``.
    """
    taking_part = vectors.filter(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    sizes = taking_part.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    shards = -(-sizes["rows"] // SHARD_ROWS) or 1
    blocks = -(-sizes["queries"] // QUERY_ROWS) or 1
    # Both sides need keys of one type: equal numbers of other types can be sent to different tasks.
    own_shard, own_block = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (shards, blocks))
    points = taking_part.select("id", "vector", own_shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = taking_part.filter("asks").select(
        "id", "vector", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), own_block.alias("block")
    )

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(points) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        sides = [part for side in (points, queries) for part in (matrix(side["vector"]), side["id"].to_numpy())]
        return Search(*sides, k, factor).table()

    met = points.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        met.applyInArrow(search, "query_id long, id long, score double")
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, exactly."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)

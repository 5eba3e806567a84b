"""Near-duplicate vectors by range search in a pruned flat graph.

1. Vectors are put into shards around centres.  A vector also joins the shards
   whose border it is close to.  Two vectors in range are at most a known
   distance apart, so at least one of them lies within half of it from the
   border between them, and both share a shard.
2. Inside a shard, every vector is linked with its nearest neighbours, except
   those that a neighbour already leads towards (robust pruning).
3. A search starts at the shard's medoid, walks towards its vector and then
   widens from there over all links that stay in range.  Every vector is
   itself one of the answers to its own search; a search that has missed it is
   repeated from the vector's own node.
4. Similarities of the pairs found are checked in double precision.  Links are
   counted, not written out: a pair counts for both of its vectors in the first
   shard that they share.
5. The adjacency lists of all shards, as far as they are in range, are united;
   their connected components are the groups of near-duplicates.

Pruning keeps, for any two vectors, a way on which each step comes closer to
the target.  So the range search finds every near vector of its shard, and the
united lists connect what links of any length connect, with few links each.

Recall is audited: a bounded sample, first of vectors that have links and lie in
several shards, is compared with all others, and if links are missing, the
borders are widened.

Defined results: vectors that are null, zero or not finite, and rows without a
label, link with nothing and are their own component; equal vectors are
compared once and count as copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm.blocks import across, blocks_of, each_group, packed
from tagtrends.llm.joins import join_small
from tagtrends.llm.vectors import matrix, usable
from tagtrends.operators.components import link_components
from tagtrends.operators.lineage import cut

COSINE = 0.98
SHARD_ROWS = 4096
MAX_CENTRES = 1024
BLOCK_ROWS = 1024
PACK_ROWS = 1024
# Links that lead out of range, for the walk from the medoid.
LONG_LINKS = 8
# Vectors that the audit compares with all others.
AUDITED = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pruned_graph(similar: np.ndarray, reach: float) -> np.ndarray:
    """Adjacency matrix of the robust-pruned graph over a matrix of similarities.

    Each node takes its nearest candidate as a neighbour and drops those that
    are nearer to this neighbour than to itself, until none is left.  Links
    below ``reach`` end after LONG_LINKS.
    """
    n = len(similar)
    waiting = np.where(np.eye(n, dtype=bool), -np.inf, similar)
    links, rows, far = np.zeros((n, n), bool), np.arange(n), np.zeros(n, int)
    while len(rows):
        nearest = waiting[rows].argmax(axis=1)
        best = waiting[rows, nearest]
        far[rows] += best < reach
        going = (best > -np.inf) & (far[rows] <= LONG_LINKS)
        rows, nearest = rows[going], nearest[going]
        links[rows, nearest] = True
        covered = similar[nearest] > similar[rows]
        covered[np.arange(len(rows)), nearest] = True
        left = waiting[rows]
        left[covered] = -np.inf
        waiting[rows] = left
    return links


def range_search(similar: np.ndarray, links: np.ndarray, reach: float) -> np.ndarray:
    """For each node, the nodes of at least ``reach`` that a search for it finds."""
    n = len(similar)
    everyone = np.arange(n)
    at = np.full(n, int(similar.sum(axis=1).argmax()))
    while True:  # all searches walk at once, each to its best neighbour
        options = np.where(links[at], similar, -np.inf)
        step = options.argmax(axis=1)
        closer = options[everyone, step] > similar[everyone, at]
        if not closer.any():
            break
        at = np.where(closer, step, at)
    near, steps = similar >= reach, links.astype(np.float32)
    seen = np.zeros((n, n), bool)
    seen[everyone, at] = near[everyone, at]

    def widen(front: np.ndarray) -> None:
        while front.any():
            moving = front.any(axis=1)
            front[moving] = (front[moving].astype(np.float32) @ steps > 0) & near[moving] & ~seen[moving]
            seen[:] |= front

    widen(seen.copy())
    missed = np.flatnonzero(~seen[everyone, everyone])
    again = np.zeros((n, n), bool)
    again[missed, missed] = True
    seen |= again
    widen(again)
    return seen


def met_before(centre: int, centres: pa.ListArray) -> np.ndarray:
    """For all pairs of rows: whether both belong to a shard whose centre has a lower number."""
    owner = np.repeat(np.arange(len(centres)), centres.value_lengths().to_numpy())
    numbers = centres.flatten().to_numpy()
    names, column = np.unique(numbers[numbers < centre], return_inverse=True)
    belongs = np.zeros((len(centres), len(names)), np.float32)
    belongs[owner[numbers < centre], column] = 1
    return belongs @ belongs.T > 0


def shard_links(table: pa.Table, cosine: float) -> pa.Table:
    """Links within shards: per vector, how many it has that no earlier shard counts, and its pruned neighbours."""
    points, members = unit(matrix(table["_vector"])), table["_member"].to_numpy()
    copies, centres = table["_copies"].to_numpy(), table["_centres"].combine_chunks()
    # Anything in range of a vector can be reached by steps within twice the range.
    reach = math.cos(2 * math.acos(cosine))
    found = {"member": [members[:0]], "links": [copies[:0]], "neighbours": []}
    for rows in each_group(table, "_shard"):
        similar = points[rows] @ points[rows].T
        some = (np.where(np.eye(len(rows), dtype=bool), -1, similar) >= reach).any(axis=1)
        if not some.any():
            continue
        rows, similar = rows[some], similar[np.ix_(some, some)]
        links = pruned_graph(similar, reach)
        linked = range_search(similar, links, reach)
        linked = (linked | linked.T) & (similar >= cosine) & across(table, rows)
        linked &= ~met_before(table["_centre"][int(rows[0])].as_py(), centres.take(pa.array(rows)))
        found["member"].append(members[rows])
        found["links"].append(linked @ copies[rows])
        found["neighbours"] += [members[rows[one]] for one in links & (similar >= cosine)]
    return pa.table(
        {
            "member": np.concatenate(found["member"]),
            "links": np.concatenate(found["links"]),
            "neighbours": pa.array(found["neighbours"], pa.list_(pa.int64())),
        }
    )


def into_shards(distinct: DataFrame, centres: np.ndarray, border: float) -> DataFrame:
    """One row per vector and shard: ``_shard``, its ``_centre``, and all ``_centres`` that the vector belongs to.

    ``border`` is the distance from the plane between two centres up to which
    a vector belongs to both of their shards.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(centres)
    widths = np.linalg.norm(centres[:, None] - centres[None], axis=2) + np.eye(len(centres))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearness = unit(matrix(batch.column("_vector"))) @ shared.value.T
            home = nearness.argmax(axis=1)
            behind = (nearness.max(axis=1)[:, None] - nearness) / widths[home]
            row, centre = np.nonzero(behind <= border)
            ends = np.searchsorted(row, np.arange(len(behind) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(centre))
            yield pa.RecordBatch.from_arrays([batch.column("_member"), lists], ["_member", "_centres"])

    placed = distinct.select("_member", "_vector").mapInArrow(run, "_member long, _centres array<long>")
    placed = placed.join(distinct.select("_member", "_label"), "_member").withColumn("_centre", F.explode("_centres"))
    return placed.withColumn("_shard", F.xxhash64("_label", "_centre"))


def recall(distinct: DataFrame, counted: DataFrame, divided: DataFrame, cosine: float) -> float:
    """The share of a bounded sample's links, found by comparing it with all vectors, that ``counted`` has.

    Vectors with links come first, and of these the ``divided`` ones, which belong to several shards.
    """
    known = distinct.join(counted.withColumnRenamed("member", "_member"), "_member", "left")
    known = known.join(divided.select("_member", F.lit(True).alias("_divided")), "_member", "left")
    order = F.col("links").isNull(), F.col("_divided").isNull(), F.xxhash64("_member", F.lit("audit")), "_member"
    rows = known.orderBy(*order).limit(AUDITED).select("_member", "_label", "_vector", "links").toArrow()
    if not len(rows):
        return 1.0
    points, labels, names = unit(matrix(rows["_vector"])), np.array(rows["_label"].to_pylist(), dtype=object), rows["_member"].to_numpy()
    shared = distinct.sparkSession.sparkContext.broadcast((points, labels, names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, labels, names = shared.value
        total = np.zeros(len(names), np.int64)
        for batch in batches:
            linked = points @ unit(matrix(batch.column("_vector"))).T >= cosine
            linked &= labels[:, None] == np.array(batch.column("_label").to_pylist(), dtype=object)[None, :]
            linked &= names[:, None] != batch.column("_member").to_numpy()[None, :]
            total += linked @ batch.column("_copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(total)], ["member", "links"])

    true = distinct.mapInArrow(run, "member long, links long").agg(F.sum("links")).first()[0]
    found = sum(rows["links"].fill_null(0).to_pylist())
    return found / true if true else 1.0


def near_duplicate_vectors(vectors: DataFrame, key: str, vector: str, label: str, cosine: float = COSINE) -> DataFrame:
    """One row per row: its key, ``n_links`` to other vectors of its label and ``component_id``.

    Vectors link if their cosine is at least ``cosine``.  The component is
    named by its smallest key.  ``key`` is an integer column without repeats.
    """
    taking_part = F.col(label).isNotNull() & usable(vector)
    rows = vectors.select(F.col(key).cast("long").alias("_id"), F.col(label).alias("_label"), F.col(vector).alias("_vector"), taking_part.alias("_in"))
    distinct = cut(
        rows.filter("_in").groupBy("_label", "_vector").agg(F.min("_id").alias("_member"), F.count(F.lit(1)).alias("_copies"))
    )
    centres = min(MAX_CENTRES, max(1, distinct.count() // SHARD_ROWS))
    chosen = distinct.orderBy(F.xxhash64("_member"), "_member").limit(centres).select("_vector").toArrow()
    points = unit(matrix(chosen["_vector"])) if len(chosen) else np.zeros((1, 1))

    # A pair in range lies at most this far apart.
    widest = math.sqrt(2 - 2 * cosine)
    border = widest / 2
    while True:
        placed = cut(into_shards(distinct, points, border))
        sizes = cut(placed.groupBy("_shard").agg(F.count(F.lit(1)).alias("_n")))
        members = cut(blocks_of(join_small(placed, sizes, "_shard"), "_shard", "_member", BLOCK_ROWS))
        met = packed(members, "_shard", PACK_ROWS).drop("_label").join(distinct.select("_member", "_vector", "_copies"), "_member")

        def search(table: pa.Table) -> pa.Table:
            return shard_links(table, cosine)

        found = cut(met.groupBy("_pack").applyInArrow(search, "member long, links long, neighbours array<long>"))
        counted = cut(found.groupBy("member").agg(F.sum("links").alias("links")).filter("links > 0"))
        divided = placed.filter("size(_centres) > 1").select("_member").distinct()
        if border >= widest or recall(distinct, counted, divided, cosine) == 1:
            break
        border = min(widest, border * 1.5)

    united = found.select("member", F.explode("neighbours").alias("neighbour"))
    components = link_components(united, "member", "neighbour")
    linked = cut(
        distinct.drop("_vector", "_label")
        .join(counted.withColumnRenamed("member", "_member"), "_member", "left")
        .join(components.withColumnRenamed("node", "_member"), "_member", "left")
        .filter("_copies > 1 or component is not null")
        .withColumn("component", F.coalesce("component", "_member"))
    )
    copies = distinct.filter("_copies > 1").select("_label", "_vector", "_member")
    belongs = rows.filter("_in").join(cut(copies), ["_label", "_vector"], "left").select("_id", F.coalesce("_member", "_id").alias("_member"))
    inside = join_small(belongs, linked, "_member", "left")
    outside = rows.filter("not _in").select("_id", F.lit(0).cast("long").alias("n_links"), F.col("_id").alias("component_id"))
    return (
        inside.select(
            "_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce("_copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "_id").alias("component_id"),
        )
        .unionByName(outside)
        .withColumnRenamed("_id", key)
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding, and whether it is the one that is kept."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return near_duplicate_vectors(vectors, "vec_id", "embedding", "label").withColumn("kept", F.col("vec_id") == F.col("component_id"))

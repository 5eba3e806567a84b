"""Joining near-duplicate texts by the Jaccard similarity of their word n-grams.

1. One pass over the texts makes a MinHash signature of every document's set
   of five-word shingles.  Equal texts are represented by one of them.
2. The signature is divided into bands.  Documents that agree in all rows of
   a band meet in a bucket.  Band and row counts follow from the recall that
   the caller wants at the similarity threshold.
3. Inside each bucket, sketches of the signatures are compared, so that
   documents that merely share a common passage part again.  What remains
   linked forms groups of candidates.
4. Inside each group the full shingle sets are intersected.  This counts every
   link exactly, also those between documents that never met in a bucket.

Pairs are compared in blocks of bounded size and never written out: a document
reports how many links it has and one link towards its class, so the output of
each step stays in proportion to the documents, however many copies there are.
Buckets and groups beyond a block are divided into pairs of blocks.

Defined results: a text of one to four words has one shingle of all its words;
texts without words, nulls included, count as equal to each other.  Keys that
are null or repeated don't tell rows apart; :func:`numbered` gives every row a
number that does.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm.blocks import across, blocks_of, each_group, local_roots, packed
from tagtrends.llm.joins import join_small
from tagtrends.llm.words import mix, word_hashes
from tagtrends.operators.components import link_components
from tagtrends.operators.lineage import checkpoint_dir, cut

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
MAX_HASHES = 256
# Bytes of the signature's sketch, and how far its estimate may be off: four standard deviations.
SKETCH_BYTES = 128
SKETCH_MARGIN = 0.15
# Documents of one bucket or group that are compared with each other at once.
BUCKET_BLOCK = 512
GROUP_BLOCK = 1024
# Rows of several buckets or groups that one call of Python handles together.
BUCKET_ROWS = 4096
GROUP_ROWS = 256
# Shingles that one matrix product covers.
COLUMNS = 4096


def bands_for(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows: the most rows per band with which ``recall`` of the pairs at ``similarity`` meet.

    A pair agrees in a band of r rows with probability ``similarity ** r``.
    More rows keep more dissimilar pairs apart but need more bands.
    """
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per group of rows: the hashes of their shingles, with repeats, and the rows' offsets."""
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, hashes, offsets in word_hashes(texts):
        counts = np.diff(offsets)
        kept = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
        ends = np.concatenate([[0], np.cumsum(kept)])
        at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], kept)
        last = np.repeat(offsets[1:], kept)
        found = np.zeros(len(at), np.uint64)
        spread = np.append(hashes[0], np.zeros(words, np.uint64))
        for place, factor in enumerate(factors):
            found += np.where(at + place < last, spread[at + place], np.uint64(0)) * factor
        yield mix(found), ends


def signatures(texts: pa.Array, bands: int, rows: int, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes (n, bands) and sketches (n, SKETCH_BYTES); a text without words has zeros."""
    hashes = bands * rows
    factors = (mix(np.arange(1, hashes + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shifts = (mix(np.arange(hashes + 1, 2 * hashes + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
    parts = [np.zeros((0, hashes), np.uint32)]
    for shingles, offsets in shingle_sets(texts, words):
        least = np.zeros((len(offsets) - 1, hashes), np.uint32)
        some = np.diff(offsets) > 0
        starts = offsets[:-1][some]
        if len(starts):
            values = (shingles >> np.uint64(32)).astype(np.uint32)
            for k in range(hashes):
                least[some, k] = np.minimum.reduceat(values * factors[k] + shifts[k], starts)
        parts.append(least)
    least = np.concatenate(parts)
    factors64 = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    banded = (least.reshape(len(least), bands, rows).astype(np.uint64) * factors64).sum(axis=2, dtype=np.uint64)
    sketch = mix(least[:, :SKETCH_BYTES].astype(np.uint64)).astype(np.uint8)
    return mix(banded + np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)), sketch


def bucket_links(table: pa.Table, similarity: float) -> pa.Table:
    """Links inside buckets, as far as the sketches allow ``similarity``."""
    members = table["_member"].to_numpy()
    sketches = np.frombuffer(b"".join(table["_sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH_BYTES)
    least = (similarity - SKETCH_MARGIN) * SKETCH_BYTES
    left, right = [], []
    for rows in each_group(table, "_bucket"):
        own = sketches[rows]
        if len(rows) == 2:
            if np.count_nonzero(own[0] == own[1]) >= least and across(table, rows)[0, 1]:
                left.append(members[rows[1:]])
                right.append(members[rows[:1]])
            continue
        near = np.stack([np.count_nonzero(own == one, axis=1) for one in own]) >= least
        roots = local_roots(near & across(table, rows))
        moved = roots != np.arange(len(rows))
        left.append(members[rows[moved]])
        right.append(members[rows[roots[moved]]])
    return pa.table({"a": np.concatenate(left or [members[:0]]), "b": np.concatenate(right or [members[:0]])})


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by matrix products."""
    sizes = [len(one) for one in sets]
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    frequent = np.bincount(codes, minlength=len(values)) > 1
    place = np.cumsum(frequent) - 1
    kept = frequent[codes]
    columns, owners = place[codes[kept]], owners[kept]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(frequent.sum()), COLUMNS):
        a, b = np.searchsorted(columns, [start, start + COLUMNS])
        present = np.zeros((len(sets), COLUMNS), np.float32)
        present[owners[a:b], columns[a:b] - start] = 1
        total += present @ present.T
    return total


def group_links(table: pa.Table, similarity: float, words: int) -> pa.Table:
    """Exact links inside candidate groups: for each member its number of links and one linked member."""
    sets = []
    for shingles, offsets in shingle_sets(table["_text"].combine_chunks(), words):
        sets += [np.unique(shingles[a:b]) for a, b in zip(offsets, offsets[1:])]
    members, copies = table["_member"].to_numpy(), table["_copies"].to_numpy()
    sizes = np.array([len(one) for one in sets], np.float64)
    found = {"a": [members[:0]], "b": [members[:0]], "links": [copies[:0]]}
    for rows in each_group(table, "_group"):
        shared = shared_shingles([sets[row] for row in rows]).astype(np.float64)
        near = shared >= similarity * (sizes[rows][:, None] + sizes[rows][None, :] - shared) - 1e-9
        near &= across(table, rows)
        found["a"].append(members[rows])
        found["b"].append(members[rows[local_roots(near)]])
        found["links"].append(near @ copies[rows])
    return pa.table({name: np.concatenate(parts) for name, parts in found.items()})


def near_duplicate_classes(
    df: DataFrame, key: str, text: str, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL
) -> DataFrame:
    """One row per row of ``df``: its key, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose shingle sets have at least the
    given Jaccard similarity.  ``class_id`` is the smallest key that can be
    reached over such links.  ``key`` is an integer column that tells rows
    apart; rows without one are left out.
    """
    bands, rows = bands_for(similarity, recall)
    texts = df.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text")
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sketches = signatures(batch.column("_text"), bands, rows, words)
            buckets = pa.FixedSizeListArray.from_arrays(pa.array(found.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64()))
            sketch = pa.array([one.tobytes() for one in sketches], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_digest"), buckets, sketch], ["_id", "_digest", "_buckets", "_sketch"])

    digest = F.when(F.col("_text").rlike(r"[^ \t-\r]"), F.unhex(F.md5("_text"))).otherwise(F.lit(b""))
    signed = cut(
        texts.withColumn("_digest", digest).mapInArrow(sign, "_id long, _digest binary, _buckets array<long>, _sketch binary")
    )
    firsts = cut(signed.groupBy("_digest").agg(F.min("_id").alias("_member"), F.count(F.lit(1)).alias("_copies")))
    belongs = signed.select("_id", "_digest").join(firsts, "_digest").select("_id", "_member", "_copies")

    # One row per text, though rows may repeat a key.
    distinct = signed.join(firsts.filter("_digest != X''"), "_digest").filter("_id = _member")
    distinct = cut(distinct.dropDuplicates(["_member"]).select("_member", "_copies", "_buckets", "_sketch"))
    banded = distinct.select("_member", F.explode("_buckets").alias("_bucket"))
    shared = cut(banded.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1"))
    met = blocks_of(join_small(banded, shared, "_bucket"), "_bucket", "_member", BUCKET_BLOCK)
    met = packed(cut(met), "_bucket", BUCKET_ROWS).join(distinct.select("_member", "_sketch"), "_member")

    def compare_sketches(table: pa.Table) -> pa.Table:
        return bucket_links(table, similarity)

    near = met.groupBy("_pack").applyInArrow(compare_sketches, "a long, b long").distinct()
    groups = link_components(near, "a", "b").select(F.col("node").alias("_member"), F.col("component").alias("_group"))
    groups = cut(groups.join(distinct.select("_member", "_copies"), "_member"))
    sizes = cut(groups.groupBy("_group").agg(F.count(F.lit(1)).alias("_n")))
    members = cut(blocks_of(join_small(groups, sizes, "_group"), "_group", "_member", GROUP_BLOCK))
    candidates = join_small(texts.withColumnRenamed("_id", "_member"), packed(members, "_group", GROUP_ROWS), "_member")

    def compare_sets(table: pa.Table) -> pa.Table:
        return group_links(table, similarity, words)

    verified = cut(candidates.groupBy("_pack").applyInArrow(compare_sets, "a long, b long, links long"))
    classes = link_components(verified, "a", "b").select(F.col("node").alias("_member"), F.col("component").alias("_class"))
    counts = verified.groupBy(F.col("a").alias("_member")).agg(F.sum("links").alias("_links"))
    linked = cut(counts.filter("_links > 0").join(classes, "_member"))
    return join_small(belongs, linked, "_member", "left").select(
        F.col("_id").alias(key),
        F.coalesce("_class", "_member").alias("class_id"),
        (F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1).alias("n_links"),
    )


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number for each row in ``_row``, stored so that every later read finds the same one."""
    path = f"{checkpoint_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def row_classes(rows: DataFrame, key: str, text: str) -> DataFrame:
    """One row per row of the :func:`numbered` ``rows``: ``_row``, its key, ``first_row``, ``class_id`` and ``n_links``.

    ``first_row`` is the row of its class with the smallest key, and
    ``class_id`` that key.  Nulls come last, and equal keys by row number.
    """
    classes = near_duplicate_classes(rows.select("_row", text), "_row", text).withColumnRenamed("class_id", "_class")
    classes = cut(classes.join(rows.select("_row", F.col(key).alias("_key")), "_row"))
    order = F.struct(F.col("_key").isNull().alias("none"), F.col("_key").alias("key"), F.col("_row").alias("row"))
    firsts = cut(classes.filter("n_links > 0").groupBy("_class").agg(F.min(order).alias("_first")))
    linked = F.col("_first").isNotNull()
    return join_small(classes, firsts, "_class", "left").select(
        "_row",
        F.col("_key").alias(key),
        F.when(linked, F.col("_first.row")).otherwise(F.col("_row")).alias("first_row"),
        F.when(linked, F.col("_first.key")).otherwise(F.col("_key")).alias("class_id"),
        "n_links",
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of near-duplicates of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return row_classes(numbered(documents), "doc_id", "text").select("doc_id", "class_id", "n_links")

"""Removing passages that occur more than once in a corpus.

A window is a run of ``window`` consecutive words of one text.  Every word
covered by a window whose word sequence also starts anywhere else is removed.

1. Every window has an anchor: of the short word sequences in it, the one with
   the smallest hash.  Equal windows have equal anchors, so a window whose
   anchor occurs once in the corpus is unique.  This rules out most of the text
   before any of it is shuffled.
2. Consecutive windows with the same repeated anchor form a piece.  Pieces go to
   the shard of their anchor, where all equal windows meet; equal pieces are
   counted instead of sent again.  Windows of an anchor that occurs very often
   are sent one by one to the shard of their own words, so no shard has to hold
   all surroundings of a common phrase.
3. Each shard builds a compressed index of its pieces
   (:mod:`tagtrends.llm.wordindex`) and streams the pieces through it by backward
   search.  Where the match that occurs at least twice is ``window`` words long,
   an interval is reported.
4. The intervals go back to the texts that hold the pieces.

Defined results: words are the longest runs without blanks, tabs and line
breaks.  Null and empty texts have none.  Equal rows are different texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm.joins import join_spread
from tagtrends.llm.wordindex import WordIndex
from tagtrends.llm.words import mix, word_hashes
from tagtrends.operators.lineage import checkpoint_dir, cut

WINDOW = 35
ANCHOR_WORDS = 8
# Windows in one piece at most.
PIECE_WINDOWS = 64
# Pieces in a shard, on average; an anchor that occurs more often is common.
SHARD_PIECES = 20_000

_SPAN = "array<struct<start:int,stop:int>>"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` over each value and the ``width`` - 1 after it."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values, np.concatenate([values[step:], np.full(min(step, len(values)), fill, values.dtype)]))
        done += step
    return values


def anchors(hashes: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: the hash of the short sequence from there, the anchor of the window from there, and whether it has one."""
    size = min(ANCHOR_WORDS, window)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    short = mix(sum(padded[k : len(hashes) + k] * factor for k, factor in enumerate(factors)))
    least = _sliding(short, window - size + 1, np.minimum, np.iinfo(np.uint64).max)
    whole = np.arange(len(hashes)) + window <= np.repeat(offsets[1:], np.diff(offsets))
    return short, least, whole


def anchor_lists(texts: pa.Array, window: int) -> pa.Array:
    """Per text the anchors of its windows, one for each place where an anchor lies."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, hashes, offsets in word_hashes(texts):
        short, least, whole = anchors(hashes[0], offsets, window)
        # A short sequence is an anchor if it is the smallest of any window around it.
        around = _sliding(np.where(whole, least, 0)[::-1], window - min(ANCHOR_WORDS, window) + 1, np.maximum, 0)[::-1]
        chosen = np.concatenate([[0], np.cumsum(short == around)])
        found.append(short[short == around])
        sizes.append(np.diff(chosen[offsets]))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))


def cut_pieces(texts: pa.Array, repeated: np.ndarray, common: np.ndarray, window: int) -> Iterator[tuple[int, int, int | None, str]]:
    """Row, first word, anchor and words of every piece; pieces of common anchors have no anchor and one window."""
    for row, hashes, offsets in word_hashes(texts):
        _, least, whole = anchors(hashes[0], offsets, window)
        taken = whole & np.isin(least, repeated)
        crowded = taken & np.isin(least, common)
        first = taken.copy()
        first[1:] &= ~taken[:-1] | (least[1:] != least[:-1]) | crowded[1:]
        at = np.arange(len(taken))
        run = at - np.maximum.accumulate(np.where(first, at, 0))
        first |= taken & (run % PIECE_WINDOWS == 0)
        starts = np.flatnonzero(first)
        # A piece ends where the next one starts or its windows stop.
        breaks = np.flatnonzero(np.append(first | ~taken, True))
        stops = breaks[np.searchsorted(breaks, starts, side="right")]
        owners = np.searchsorted(offsets, starts, side="right") - 1
        words, current = [], -1
        for owner, start, stop, anchor, alone in zip(
            owners.tolist(), starts.tolist(), (stops + window - 1).tolist(), least[starts].view(np.int64).tolist(), crowded[starts].tolist()
        ):
            if owner != current:
                words, current = texts[row + owner].as_py().split(), owner
            begin = start - int(offsets[owner])
            yield row + owner, begin, None if alone else anchor, b" ".join(words[begin : begin + stop - start])


def repeated_spans(pieces: pa.Table, window: int) -> pa.Table:
    """For each piece of a shard the word ranges that repeated windows cover."""
    texts = pieces["words"].combine_chunks()
    parts, sizes = [], []
    for _, hashes, offsets in word_hashes(texts):
        parts.append(hashes[0])
        sizes.append(np.diff(offsets))
    sizes = np.concatenate(sizes)
    stops = np.cumsum(sizes + 1) - 1
    starts = stops - sizes
    # Number 0 divides the pieces.
    text = np.zeros(int(stops[-1]) + 1, np.int64)
    place = np.ones(len(text), bool)
    place[stops] = False
    text[place] = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
    index = WordIndex(text, np.repeat(np.minimum(pieces["n"].to_numpy(), 2), sizes + 1), window)
    hits = np.flatnonzero(index.matches(text, starts, stops) == window)
    owner = np.searchsorted(stops, hits)
    # Windows that overlap or touch cover one range.
    fresh = np.append(True, (np.diff(hits) > window) | (np.diff(owner) > 0))[: len(hits)]
    begin, last = hits[fresh], hits[np.append(fresh[1:], True)[: len(hits)]]
    owner = owner[fresh]
    spans = pa.StructArray.from_arrays(
        [pa.array((begin - starts[owner]).astype(np.int32)), pa.array((last + window - starts[owner]).astype(np.int32))], ["start", "stop"]
    )
    rows, counts = np.unique(owner, return_counts=True)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), spans)
    return pieces.select(["route", "piece", "n"]).take(pa.array(rows)).append_column("spans", lists)


def _text_key(key: str, text: str) -> Column:
    """Tells different texts apart, also where keys are null or repeated."""
    return F.concat(F.unhex(F.md5(F.coalesce(text, F.lit("")))), F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read again; smaller than a checkpoint for texts."""
    path = f"{checkpoint_dir(df.sparkSession)}/pieces-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_ranges(docs: DataFrame, key: str, text: str, window: int = WINDOW) -> DataFrame:
    """``_key``, as of :func:`_text_key`, and ``spans``, the ranges of words to remove, for texts that have any."""
    texts = docs.select(_text_key(key, text).alias("_key"), F.col(text).cast("binary").alias("_text"))

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("_key"), anchor_lists(batch.column("_text"), window)], ["_key", "anchors"])

    listed = cut(texts.mapInArrow(list_anchors, "_key binary, anchors array<long>").filter("size(anchors) > 0"))
    counted = listed.select(F.explode("anchors").alias("anchor")).groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    repeated = cut(counted.filter("n > 1").withColumn("common", F.when(F.col("n") > SHARD_PIECES, F.col("anchor"))))
    held = listed.select("_key", F.explode("anchors").alias("anchor"))
    asked = join_spread(held, repeated, ["anchor"], "n").groupBy("_key").agg(
        F.collect_set("anchor").alias("repeated"), F.collect_set("common").alias("common")
    )

    def make_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for name in ("repeated", "common")]
            pieces = list(cut_pieces(batch.column("_text"), *map(np.unique, lists), window))
            rows, begins, routes, words = zip(*pieces) if pieces else ((), (), (), ())
            columns = [batch.column("_key").take(pa.array(rows, pa.int32())), pa.array(begins, pa.int32()), pa.array(routes, pa.int64()), pa.array(words, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_key", "begin", "route", "words"])

    pieces = texts.join(asked, "_key").mapInArrow(make_pieces, "_key binary, begin int, route long, words binary")
    pieces = _stored(
        pieces.select(
            "_key", "begin", "words", F.xxhash64("words").alias("piece"), F.coalesce("route", F.xxhash64("words", F.lit(1))).alias("route")
        )
    )
    shards = 1 + (repeated.agg(F.sum("n")).first()[0] or 0) // SHARD_PIECES
    distinct = pieces.groupBy("route", "piece", "words").agg(F.count(F.lit(1)).alias("n"))

    def search(shard: pa.Table) -> pa.Table:
        return repeated_spans(shard, window)

    found = distinct.groupBy(F.pmod(F.xxhash64("route"), F.lit(shards))).applyInArrow(search, f"route long, piece long, n long, spans {_SPAN}")
    places = join_spread(pieces.select("_key", "begin", "route", "piece"), cut(found), ["route", "piece"], "n")
    moved = F.transform("spans", lambda s: F.struct((s.start + F.col("begin")).alias("start"), (s.stop + F.col("begin")).alias("stop")))
    return places.select("_key", moved.alias("spans")).groupBy("_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def keep_words(text: bytes | None, spans: list[dict]) -> tuple[int, int, bytes]:
    """Number of words, number of removed words, and the others joined by blanks."""
    words = (text or b"").split()
    kept, done = [], 0
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if stop > done:
            kept += words[done : max(start, done)]
            done = stop
    kept += words[done:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def without_repeats(docs: DataFrame, key: str, text: str, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` in ``row``, with ``n_words``, ``n_removed`` and ``kept``, the text that is left."""

    @F.arrow_udf("n_words long, n_removed long, kept binary")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            found = [keep_words(one.as_py(), ranges.as_py() or []) for one, ranges in zip(texts, spans)]
            columns = list(zip(*found)) or [(), (), ()]
            types = (pa.int64(), pa.int64(), pa.binary())
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_words", "n_removed", "kept"])

    rows = docs.select(F.struct("*").alias("row"), _text_key(key, text).alias("_key"), F.col(text).cast("binary").alias("_text"))
    found = rows.join(repeated_ranges(docs, key, text, window), "_key", "left").select("row", keep("_text", "spans").alias("found"))
    return found.select("row", "found.n_words", "found.n_removed", F.col("found.kept").cast("string").alias("kept"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeated passages take away, and a digest of the others."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = without_repeats(documents, "doc_id", "text")
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

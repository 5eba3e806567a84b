"""Finding spelling variants: words that differ by one letter, and the form most people write.

Every word runs down two tries, one over the words and one over the reversed
words, so that each of its beginnings and endings is a node with a number.  A
pair of numbers (node of the beginning, node of the ending) stands for a word
with one letter skipped, or, if both meet without a gap, for the whole word
divided at a place.  Two words that differ by one replaced letter share a pair
with a gap at the same place; if one has a letter more, its pair with a gap is
a pair without one of the other.  So all neighbours of a word meet at its own
pairs, and no two words are compared.  A node's number is a 64-bit hash of its
path, which every task computes for itself; a wrong match would need two equal
hashes beside an equal other half.

A pair has at most one whole word and one word for each letter of the alphabet,
so no group grows with the corpus.  A group reports to each member only how
many neighbours it has there and which of them is the most frequent.

Defined results: null and empty texts have no words.  Repeated rows count each
time.  Words may be of any length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrends.llm.joins import join_small
from tagtrends.llm.words import mix
from tagtrends.operators.lineage import cut

# Letters that form words: A to Z in both cases and U+00C0 to U+00FF.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
# Distinct words that a task counts before it passes them on.
TASK_WORDS = 200_000
# Words whose nodes are numbered together, and letters at most, unless one word has more.
BLOCK_LETTERS = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)


def lower_ascii(text: bytes | None) -> str:
    """The text with only A to Z in lower case; null is empty."""
    return (text or b"").lower().decode("utf-8", "replace")


def count_words(texts: DataFrame, text: str, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words with enough letters and occurrences."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for one in batch.column(0):
                counts.update(LETTERS.findall(lower_ascii(one.as_py())))
                if len(counts) > TASK_WORDS:
                    yield batch_of(Counter({word: n for word, n in counts.items() if len(word) >= least_letters}))
                    counts.clear()
        yield batch_of(Counter({word: n for word, n in counts.items() if len(word) >= least_letters}))

    counted = texts.select(F.col(text).cast("binary")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def node_numbers(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words in a row, the words' offsets, and the trie nodes before each letter and at the ends.

    The nodes of word ``i`` are at ``offsets[i] + i`` to ``offsets[i + 1] + i``:
    first those of its beginnings, by length, then those of its endings, by
    where they start.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(word) for word in words])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(len(letters)) - np.repeat(offsets[:-1], sizes)
    powers = np.cumprod(np.full(int(sizes.max(initial=0)) + 1, _BASE, np.uint64))
    values = mix(letters.astype(np.uint64))
    nodes = []
    at = np.arange(len(letters) + len(words)) - np.repeat(np.arange(len(words)), sizes + 1)
    for distance in (place, np.repeat(sizes, sizes) - 1 - place):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[distance], dtype=np.uint64)])
        nodes.append(sums[at])
    ahead = mix(nodes[0] - np.repeat(nodes[0][offsets[:-1] + np.arange(len(words))], sizes + 1))
    behind = mix(np.repeat(nodes[1][offsets[1:] + np.arange(len(words))], sizes + 1) - nodes[1])
    return letters, offsets, ahead, behind


def node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of every word: ``gap`` is 0 without a skipped letter, 1 with one, and 2 if the letter before is the same."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        for rows in _blocks(np.cumsum([len(word) for word in words])):
            letters, offsets, ahead, behind = node_numbers(words[rows])
            sizes = np.diff(offsets)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(letters)) + owner
            same = np.concatenate([[False], letters[1:] == letters[:-1]])[: len(letters)]
            same[offsets[:-1][sizes > 0]] = False
            members = np.concatenate([owner, np.repeat(np.arange(len(sizes)), sizes + 1)])
            columns = [
                np.concatenate([ahead[at], ahead]).view(np.int64),
                np.concatenate([behind[at + 1], behind]).view(np.int64),
                np.concatenate([1 + same, np.zeros(len(ahead))]).astype(np.int8),
                batch.column("rank").to_numpy()[rows][members],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["beginning", "ending", "gap", "rank"])


def _blocks(ends: np.ndarray) -> Iterator[slice]:
    """Consecutive groups of rows with about BLOCK_LETTERS letters, at least one row each."""
    row = 0
    while row < len(ends):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + BLOCK_LETTERS, side="right")))
        yield slice(row, end)
        row = end


def near_words(ranked: DataFrame) -> DataFrame:
    """For each of the distinct words (``word``, ``rank``) with a neighbour: ``n_near``, and ``best``, its neighbours' lowest rank."""
    pairs = ranked.select("word", "rank").mapInArrow(node_pairs, "beginning long, ending long, gap byte, rank long")
    group = Window.partitionBy("beginning", "ending")
    whole, gap, first_gap = F.col("gap") == 0, F.col("gap") > 0, F.col("gap") == 1
    met = pairs.withColumns(
        {
            "gaps": F.count_if(gap).over(group),
            "first_gaps": F.count_if(first_gap).over(group),
            "whole": F.min(F.when(whole, F.col("rank"))).over(group),
            "top_first_gap": F.min(F.when(first_gap, F.col("rank"))).over(group),
            "top": F.min(F.when(gap, F.col("rank"))).over(group),
        }
    ).withColumn("second", F.min(F.when(gap & (F.col("rank") != F.col("top")), F.col("rank"))).over(group))
    replaced = F.when(F.col("top") == F.col("rank"), F.col("second")).otherwise(F.col("top"))
    shorter = F.when(first_gap, F.col("whole"))
    count = F.when(whole, F.col("first_gaps")).otherwise(F.col("gaps") - 1 + shorter.isNotNull().cast("int"))
    best = F.when(whole, F.col("top_first_gap")).otherwise(F.least(replaced, shorter))
    near = met.select("rank", count.alias("near"), best.alias("best")).filter("near > 0")
    return near.groupBy("rank").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """``rank`` and ``root``, the last word reached over ``form``; each round doubles the steps taken."""
    reached = cut(links.select("rank", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        moved = cut(join_small(reached, onward, "root", "left").select("rank", F.coalesce("next", "root").alias("root"), "next"))
        if moved.filter("next IS NOT NULL").isEmpty():
            return reached
        reached = moved.drop("next")


def word_forms(words: DataFrame, lead: int = 2) -> DataFrame:
    """The form of every counted word (``word``, ``n``): its most frequent near word, if at least ``lead`` times as frequent.

    On ties it is the first in code-point order.  Adds ``n_near``, ``form``
    with its count ``form_n``, null if there is none, and ``root``, where
    following the forms ends.
    """
    # The rank grows with the order of the rows, which is all that is asked of it.
    ranked = cut(words.select("word", "n").orderBy(F.desc("n"), "word").withColumn("rank", F.monotonically_increasing_id()))
    best = ranked.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = cut(near_words(ranked).join(best, "best").join(ranked.select("rank", "n"), "rank"))
    wins = near.filter(F.col("form_n") >= lead * F.col("n"))
    roots = follow(wins.select("rank", F.col("best").alias("form")))
    ends = roots.join(ranked.select(F.col("rank").alias("root"), F.col("word").alias("end")), "root").drop("root")
    formed = wins.select("rank", "form", "form_n").join(ends, "rank")
    found = ranked.join(near.select("rank", "n_near"), "rank", "left").join(formed, "rank", "left")
    return found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("end", "word").alias("root"))

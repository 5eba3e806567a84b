"""Scoring texts by masked pseudo-likelihood.

A small network predicts every word of a text from the words on both sides of
it, as if the word itself were hidden.  A document's score is the sum of the
log-probabilities of its words: the closer to zero for its length, the more
the text is like the corpus.

Words are hashed into CLASSES * CLASSES buckets.  A bucket is predicted in two
steps, first its row, then its place in the row, which needs two small
softmaxes instead of a large one and still gives probabilities that sum to 1.
The word's own share of its bucket follows from the counts of all words of the
corpus, so a rare word doesn't pass for a frequent one in the same bucket.
These counts grow with the corpus, so they stay a distributed table.

Texts are read once, in portions.  A portion lists each of its words once, so
even the commonest word has only one row per portion wherever words are
counted or looked up, and a text's place in its portion never leaves it.

The network learns from all documents.  It starts as the corpus's own word
frequencies and is trained in ROUNDS rounds.  A hash of their content deals the
texts to rounds and to shards of about SHARD_WORDS words.  In a round every
shard trains a copy of the last average, and the copies are averaged by their
numbers of words.  So the scores don't depend on how the scan was split.  A
larger corpus has more shards per round, not more steps.  Parameters have a
fixed size; only they leave the tasks as a whole.

Defined results: null and empty texts have no words and a log-probability of
0, and no mean; an empty corpus gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm.arrays import summed_over_tasks
from tagtrends.llm.joins import join_small
from tagtrends.llm.words import padded_buckets, word_hashes
from tagtrends.operators.lineage import cut

CLASSES = 32
BUCKETS = CLASSES * CLASSES
HIDDEN = 32
WINDOW = 2  # words on each side
OFFSETS = [offset for offset in range(-WINDOW, WINDOW + 1) if offset]
BATCH = 4096
RATE = 0.05
# Words after which a portion of texts is closed; a text is never divided.
PORTION_WORDS = 1 << 20
# Trainings that follow each other, and the words of each copy that is trained in one.
ROUNDS = 4
SHARD_WORDS = 1 << 18

SHAPES = {
    "context": (len(OFFSETS), BUCKETS + 1, HIDDEN),  # vectors of neighbours, by their place
    "first": (HIDDEN, CLASSES),
    "first_bias": (CLASSES,),
    "row": (CLASSES, HIDDEN),  # what the known row adds to the context
    "second": (HIDDEN, CLASSES),
    "second_bias": (CLASSES, CLASSES),
}
SIZE = sum(int(np.prod(shape)) for shape in SHAPES.values())


def views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The named parameters as views of one flat array."""
    named, start = {}, 0
    for name, shape in SHAPES.items():
        named[name] = flat[start : start + int(np.prod(shape))].reshape(shape)
        start += int(np.prod(shape))
    return named


def word_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per group of rows: buckets with padding around every text, and the rows' offsets."""
    for ids, offsets in padded_buckets(texts, BUCKETS, WINDOW):
        yield np.concatenate([np.full(WINDOW, BUCKETS, np.int32), ids[0]]), offsets + WINDOW


def log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def forward(model: dict[str, np.ndarray], ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden layers and log-probabilities of both steps for the hidden words at ``at``."""
    context = sum(model["context"][k][ids[at + offset]] for k, offset in enumerate(OFFSETS))
    row = ids[at] // CLASSES
    one, two = np.tanh(context), np.tanh(context + model["row"][row])
    return one, two, log_softmax(one @ model["first"] + model["first_bias"]), log_softmax(two @ model["second"] + model["second_bias"][row])


def word_log_probabilities(model: dict[str, np.ndarray], ids: np.ndarray) -> np.ndarray:
    """The log-probability of every word given its neighbours; 0 for padding."""
    scores = np.zeros(len(ids))
    words = np.flatnonzero(ids < BUCKETS)
    for at in np.split(words, range(BATCH, len(words), BATCH)):
        _, _, first, second = forward(model, ids, at)
        places = np.arange(len(at))
        scores[at] = first[places, ids[at] // CLASSES] + second[places, ids[at] % CLASSES]
    return scores


def add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """total[rows[i]] += values[i], also for repeated rows."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    total[ordered[starts]] += np.add.reduceat(values[order], starts)


def train_step(model: dict[str, np.ndarray], squares: dict[str, np.ndarray], ids: np.ndarray, at: np.ndarray) -> None:
    """One Adagrad step on the mean log loss of the hidden words at ``at``."""
    one, two, first, second = forward(model, ids, at)
    row, places = ids[at] // CLASSES, np.arange(len(at))
    first, second = np.exp(first), np.exp(second)
    first[places, row] -= 1
    second[places, ids[at] % CLASSES] -= 1
    first /= len(at)
    second /= len(at)
    back_two = second @ model["second"].T * (1 - two**2)
    back = first @ model["first"].T * (1 - one**2) + back_two
    gradients = {name: np.zeros(SHAPES[name], np.float32) for name in SHAPES}
    gradients["first"], gradients["first_bias"] = one.T @ first, first.sum(axis=0)
    gradients["second"] = two.T @ second
    add_rows(gradients["second_bias"], row, second)
    add_rows(gradients["row"], row, back_two)
    for k, offset in enumerate(OFFSETS):
        add_rows(gradients["context"][k], ids[at + offset], back)
    gradients["context"][:, BUCKETS] = 0
    for name, gradient in gradients.items():
        squares[name] += gradient**2
        model[name] -= RATE * gradient / np.sqrt(squares[name])


def frequency_model(counts: np.ndarray) -> np.ndarray:
    """Parameters that predict the corpus's word frequencies, whatever the neighbours."""
    flat = np.random.default_rng(11).normal(0, 0.1, SIZE).astype(np.float32)
    model, counts = views(flat), counts.reshape(CLASSES, CLASSES) + 1.0
    model["context"][:, BUCKETS] = 0
    model["first"][:] = 0
    model["second"][:] = 0
    model["first_bias"][:] = np.log(counts.sum(axis=1) / counts.sum())
    model["second_bias"][:] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return flat


def score(df: DataFrame, text: str, parameters: np.ndarray) -> DataFrame:
    """Adds ``n_words``, ``log_probability`` (the sum over their buckets) and ``mean_log_probability``."""
    shared = df.sparkSession.sparkContext.broadcast(parameters)

    @F.arrow_udf("n_words long, log_probability double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = views(shared.value)
        for texts in batches:
            words, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
            for ids, offsets in word_windows(texts):
                words.append(np.diff(offsets) - WINDOW)
                sums.append(np.add.reduceat(word_log_probabilities(model, ids), offsets[:-1]))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(words)), pa.array(np.concatenate(sums))], ["n_words", "log_probability"])

    return (
        df.withColumn("_score", run(F.col(text)))
        .withColumns({"n_words": F.col("_score.n_words"), "log_probability": F.col("_score.log_probability")})
        .withColumn("mean_log_probability", F.try_divide("log_probability", "n_words"))
        .drop("_score")
    )


def text_digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.astype(np.int32).tobytes(), 1)


def _unpacked(cell: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(cell), np.int32)


def word_portions(df: DataFrame, text: str = "text") -> DataFrame:
    """The texts of ``df`` in portions, one row each.

    ``digests`` and ``sizes`` are those of the texts; ``words`` holds the hash of
    every distinct word in order, ``counts`` its occurrences, and ``places``
    where in ``words`` each word of the texts stands.
    """
    enough = PORTION_WORDS

    def close(portion: int, digests: list[bytes], hashes: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        words, places, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        row = {"portion": portion, "n_words": len(places), "digests": b"".join(digests), "sizes": _packed(np.concatenate(sizes))}
        return pa.RecordBatch.from_pylist([row | {"words": words.tobytes(), "counts": _packed(counts), "places": _packed(places)}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion, held = TaskContext.get().partitionId() << 32, 0
        digests, hashes, sizes = [], [], []
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, words, offsets in word_hashes(batch.column(1)):
                digests += keys[first : first + len(offsets) - 1]
                hashes.append(words[0])
                sizes.append(np.diff(offsets))
                held += len(words[0])
                if held >= enough:
                    yield close(portion, digests, hashes, sizes)
                    portion, held = portion + 1, 0
                    digests, hashes, sizes = [], [], []
        if digests:
            yield close(portion, digests, hashes, sizes)

    columns = "portion long, n_words long, digests binary, sizes binary, words binary, counts binary, places binary"
    return df.select(text_digest(text), text).mapInArrow(run, columns)


def bucket_counts(portions: DataFrame) -> np.ndarray:
    """The number of words in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(BUCKETS)
        for batch in batches:
            for words, counts in zip(*(column.to_pylist() for column in batch.columns)):
                total += np.bincount(np.frombuffer(words, np.uint64) % np.uint64(BUCKETS), _unpacked(counts), BUCKETS)
        return total

    return summed_over_tasks(portions.select("words", "counts"), BUCKETS, count)


def training_shards(portions: DataFrame) -> DataFrame:
    """The buckets of all texts, dealt to shards by content: ``shard`` and its padded ``ids``.

    Copies of one text are dealt evenly to all shards.
    """
    words = portions.agg(F.sum("n_words")).first()[0] or 0
    shards = ROUNDS * max(1, round(words / (ROUNDS * SHARD_WORDS)))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = (np.frombuffer(row["words"], np.uint64) % np.uint64(BUCKETS)).astype(np.int16)[_unpacked(row["places"])]
                ends = np.cumsum(_unpacked(row["sizes"]))
                digests, firsts, copies = np.unique(np.frombuffer(row["digests"], "V16"), return_index=True, return_counts=True)
                cells = [ids[end - size : end].tobytes() for end, size in zip(ends[firsts], _unpacked(row["sizes"])[firsts])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one.tobytes() for one in digests], pa.binary()), pa.array(copies), pa.array(cells, pa.binary())],
                    ["digest", "copies", "ids"],
                )

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[name].to_pylist() for name in ("digest", "repeats", "ids"))))
        order = np.repeat(np.arange(len(rows)), [repeats for _, repeats, _ in rows])
        gap = np.full(WINDOW, BUCKETS, np.int16).tobytes()
        shard = table["shard"][0].as_py()
        mixed = np.random.default_rng(shard).permutation(order)
        return pa.table({"shard": [shard], "ids": pa.array([gap + b"".join(rows[i][2] + gap for i in mixed)], pa.binary())})

    known = portions.select("digests", "sizes", "words", "places").mapInArrow(texts, "digest binary, copies long, ids binary")
    known = known.filter(F.length("ids") > 0).groupBy("digest").agg(F.sum("copies").alias("copies"), F.first("ids").alias("ids"))
    dealt = known.withColumn("turn", F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(shards)) - 1))).select(
        F.pmod(F.pmod(F.xxhash64("digest"), F.lit(shards)) + F.col("turn"), F.lit(shards)).alias("shard"),
        F.floor((F.col("copies") - 1 - F.col("turn")) / shards + 1).alias("repeats"),
        "digest",
        "ids",
    )
    # A stated number of partitions keeps these small but laborious rows spread over many tasks.
    tasks = int(portions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(tasks, "shard").groupBy("shard").applyInArrow(join, "shard long, ids binary")


def train(portions: DataFrame, buckets: np.ndarray) -> np.ndarray:
    """The parameters, learned from every text of ``portions``; ``buckets`` are their :func:`bucket_counts`."""
    shards = cut(training_shards(portions))
    state = np.concatenate([frequency_model(buckets), np.full(SIZE, 1e-6, np.float32)])
    for turn in range(ROUNDS):
        shared = portions.sparkSession.sparkContext.broadcast(state)

        def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(2 * SIZE + 1)
            for batch in batches:
                for cell in batch.column(0).to_pylist():
                    ids, own = np.frombuffer(cell, np.int16), shared.value.copy()
                    hidden = np.flatnonzero(ids < BUCKETS)
                    for at in np.split(hidden, range(BATCH, len(hidden), BATCH)):
                        train_step(views(own[:SIZE]), views(own[SIZE:]), ids, at)
                    total += np.append((own - shared.value) * float(len(hidden)), len(hidden))
            return total

        total = summed_over_tasks(shards.filter(F.col("shard") % ROUNDS == turn).select("ids"), 2 * SIZE + 1, learn)
        state = state + total[:-1] / max(total[-1], 1)
    return state[:SIZE]


def word_shares(portions: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Per distinct text its ``digest`` and ``share``: the sum of log P(word | bucket) over its words."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion, words, counts in zip(*(column.to_pylist() for column in batch.columns)):
                words = np.frombuffer(words, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), portion)), pa.array(words), pa.array(_unpacked(counts))], ["portion", "word", "count"])

    def add(portion: pa.Table, known: pa.Table) -> pa.Table:
        row = portion.to_pylist()[0]
        words, totals = known["word"].to_numpy().view(np.uint64), known["total"].to_numpy()
        order = np.argsort(words)
        shares = np.log(totals[order] / buckets[words[order] % np.uint64(BUCKETS)])
        sizes, digests = _unpacked(row["sizes"]), row["digests"]
        sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), shares[_unpacked(row["places"])], len(sizes))
        return pa.table({"digest": pa.array([digests[i : i + 16] for i in range(0, len(digests), 16)], pa.binary()), "share": sums})

    listed = portions.select("portion", "words", "counts").mapInArrow(unfold, "portion long, word long, count int")
    totals = listed.groupBy("word").agg(F.sum("count").alias("total"))
    known = listed.join(totals, "word").select("portion", "word", "total")
    texts = portions.select("portion", "digests", "sizes", "places").groupBy("portion")
    shares = texts.cogroup(known.groupBy("portion")).applyInArrow(add, "digest binary, share double")
    return shares.groupBy("digest").agg(F.min("share").alias("share"))


def likelihoods(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds what :func:`score` adds, for the words themselves instead of their buckets, under a model of ``documents``."""
    portions = cut(word_portions(documents, text))
    buckets = bucket_counts(portions)
    shares = cut(word_shares(portions, buckets).select(F.col("digest").alias("_digest"), F.col("share").alias("_share")))
    scored = score(documents, text, train(portions, buckets)).withColumn("_digest", text_digest(text))
    return (
        join_small(scored, shares, "_digest", "left")
        .withColumn("log_probability", F.col("log_probability") + F.col("_share"))
        .withColumn("mean_log_probability", F.try_divide("log_probability", "n_words"))
        .drop("_digest", "_share")
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a model of all documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return likelihoods(documents).drop("text")

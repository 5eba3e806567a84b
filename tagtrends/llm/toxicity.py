"""A convolutional toxicity classifier over hashed word embeddings.

Words (lower-case runs of letters and digits) are hashed into a fixed number
of buckets, each with a small vector; so are their first bytes, which lets
inflected forms share what is known about their stem.  Filters of several
widths slide over a document's word vectors, the strongest answer of each
filter anywhere in the text counts, and a logistic unit turns these answers
into a score.  Every labelled document takes part in the training: each task
trains the network on its own documents, and the networks are averaged after
every round.  Scoring covers every whole text in Arrow batches without a
shuffle.

The score depends on the text alone.  Decisions use a threshold calibrated
for the document's language on a quarter of the labelled documents, which the
filters did not see; languages with few toxic examples share one threshold.

Defined results: null and empty texts get the score of a text without words;
rows of unknown or null language use the shared threshold; without any
labelled rows of both classes every score is the share of toxic labels.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm.arrays import summed_over_tasks
from tagtrends.llm.labelled import in_fold
from tagtrends.llm.words import FOLDED, padded_buckets
from tagtrends.operators.lineage import checkpoint_dir

BUCKETS = 1 << 16
PREFIX_BYTES = 4
DIMENSIONS = 4  # for the word, and again for its prefix
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
# Times that tasks train on their documents before their networks are averaged, and passes each time.
ROUNDS = 2
EPOCHS = 4
BATCH = 64
# Documents that a task should have at least, and words that it trains on at once.
TASK_DOCUMENTS = 4096
PORTION_WORDS = 1 << 21
# Steps between 0 and 1 in which scores are counted to find thresholds.
SCORE_STEPS = 10_000
# Toxic examples that a language needs for a threshold of its own.
LANGUAGE_EXAMPLES = 20

PAD = BUCKETS  # a bucket with the zero vector
TAPS = [(width, tap) for width in WIDTHS for tap in range(width)]


def bucket_ids(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per group of rows: the (2, n) buckets of words and prefixes, and the rows' offsets."""
    return padded_buckets(texts, BUCKETS, max(WIDTHS), FOLDED, PREFIX_BYTES)


@dataclass
class ConvolutionalModel:
    """The parameters; vectors[c] belongs to words (0) or prefixes (1)."""

    vectors: np.ndarray
    taps: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def inputs(self, ids: np.ndarray) -> np.ndarray:
        return np.concatenate([self.vectors[0][ids[0]], self.vectors[1][ids[1]]], axis=1)

    def answers(self, inputs: np.ndarray) -> np.ndarray:
        """Each filter's answer at each position, before the bias."""
        parts = inputs @ self.taps.transpose(1, 0, 2).reshape(self.taps.shape[1], -1)
        found = np.zeros((len(inputs), len(WIDTHS) * FILTERS), dtype=np.float32)
        for k, (width, tap) in enumerate(TAPS):
            column = WIDTHS.index(width) * FILTERS
            found[: len(inputs) - tap, column : column + FILTERS] += parts[tap:, k * FILTERS : (k + 1) * FILTERS]
        return found

    def scores(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        answers = self.answers(self.inputs(ids))
        # Windows that begin in a row's padding reach into the next row.
        answers[(offsets[1:, None] - np.arange(1, max(WIDTHS))).ravel()] = -np.inf
        pooled = np.maximum(np.maximum.reduceat(answers, offsets[:-1]) + self.bias, 0)
        # A matrix product would round a row by its place among the others.
        return 1 / (1 + np.exp(-((pooled * self.out).sum(axis=1) + self.out_bias[0])))


PARAMETERS = ("vectors", "taps", "bias", "out", "out_bias")


def flat(model: ConvolutionalModel) -> np.ndarray:
    """All parameters in one array."""
    return np.concatenate([getattr(model, name).ravel() for name in PARAMETERS]).astype(np.float64)


def shaped(cells: np.ndarray, like: ConvolutionalModel) -> ConvolutionalModel:
    """The model whose parameters :func:`flat` put into ``cells``."""
    arrays, start = {}, 0
    for name in PARAMETERS:
        old = getattr(like, name)
        arrays[name] = cells[start : start + old.size].reshape(old.shape).astype(old.dtype)
        start += old.size
    return ConvolutionalModel(**arrays)


def document_counts(ids: np.ndarray, offsets: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """In how many clean (0) and toxic (1) documents each bucket of words and of prefixes occurs."""
    counts = np.zeros((2, 2, BUCKETS + 1))
    for start, end, bad in zip(offsets, offsets[1:], toxic):
        for channel in (0, 1):
            counts[channel, int(bad), np.unique(ids[channel, start:end])] += 1
    return counts


def log_odds(counts: np.ndarray, clean: int, toxic: int) -> np.ndarray:
    """How much more often each bucket occurs in toxic documents than in others, as smoothed log odds."""
    odds = np.log((counts[1] + 1) / (toxic + 2)) - np.log((counts[0] + 1) / (clean + 2))
    odds[counts.max(axis=0) < 1] = 0
    odds[PAD] = 0
    return odds


def first_model(counts: np.ndarray, clean: int, toxic: int, seed: int = 7) -> ConvolutionalModel:
    """The network before training.

    The first coordinate of every vector is the bucket's log odds, the others
    are random.
    """
    rng = np.random.default_rng(seed)
    filters = len(WIDTHS) * FILTERS
    model = ConvolutionalModel(
        vectors=rng.normal(0, 0.1, (2, BUCKETS + 1, DIMENSIONS)).astype(np.float32),
        taps=rng.normal(0, 0.3, (len(TAPS), 2 * DIMENSIONS, FILTERS)).astype(np.float32),
        bias=np.zeros(filters, np.float32),
        out=rng.normal(0, 0.3, filters),
        out_bias=np.zeros(1),
    )
    for channel in (0, 1):
        model.vectors[channel, :, 0] = log_odds(counts[channel], clean, toxic) / 3
    model.vectors[:, PAD] = 0
    share = toxic / max(1, clean + toxic)
    model.out_bias[0] = np.log((share + 1e-3) / (1 - share + 1e-3))
    if not clean or not toxic:
        model.out[:] = 0
    return model


def fit(model: ConvolutionalModel, squares: dict[str, np.ndarray], ids: np.ndarray, offsets: np.ndarray, toxic: np.ndarray) -> None:
    """Trains the network with Adagrad on documents ``ids[:, offsets[i]:offsets[i + 1]]``.

    Pooling passes each error on to one window per filter, so only these
    windows' filters and vectors move.  ``squares`` keeps the steps' sizes
    from one call to the next.
    """
    rng = np.random.default_rng(len(toxic))
    filters = len(WIDTHS) * FILTERS

    def move(name: str, gradient: np.ndarray, at=...) -> None:
        squares[name][at] += gradient**2
        getattr(model, name)[at] -= 0.05 * gradient / np.sqrt(squares[name][at])

    for _ in range(EPOCHS):
        order = rng.permutation(len(toxic))
        for some in np.split(order, range(BATCH, len(order), BATCH)):
            spans = [(offsets[i], offsets[i + 1] - max(WIDTHS) + 1) for i in some]
            best = np.empty((len(some), filters), dtype=np.int64)
            top = np.empty((len(some), filters), dtype=np.float32)
            for row, (start, end) in enumerate(spans):
                answers = model.answers(model.inputs(ids[:, start : end + max(WIDTHS) - 1]))[: end - start]
                place = answers.argmax(axis=0)
                best[row], top[row] = start + place, answers[place, np.arange(filters)]
            pooled = np.maximum(top + model.bias, 0)
            guess = 1 / (1 + np.exp(-(pooled @ model.out + model.out_bias[0])))
            error = (guess - toxic[some]) / len(some)
            back = (error[:, None] * model.out * (pooled > 0)).astype(np.float32)
            moved: list[tuple[np.ndarray, np.ndarray]] = []
            tap_gradients = np.zeros_like(model.taps)
            for k, (width, tap) in enumerate(TAPS):
                columns = slice(WIDTHS.index(width) * FILTERS, (WIDTHS.index(width) + 1) * FILTERS)
                touched = ids[:, best[:, columns] + tap]
                seen = np.concatenate([model.vectors[0][touched[0]], model.vectors[1][touched[1]]], axis=2)
                tap_gradients[k] = np.einsum("bfd,bf->df", seen, back[:, columns])
                moved.append((touched, back[:, columns, None] * model.taps[k].T))
            move("out", pooled.T @ error)
            move("out_bias", np.array([error.sum()]))
            move("bias", back.sum(axis=0))
            move("taps", tap_gradients)
            for channel in (0, 1):
                buckets = np.concatenate([touched[channel].ravel() for touched, _ in moved])
                dims = slice(channel * DIMENSIONS, (channel + 1) * DIMENSIONS)
                steps = np.concatenate([step[..., dims].reshape(-1, DIMENSIONS) for _, step in moved])
                unique, place = np.unique(buckets, return_inverse=True)
                gradient = np.zeros((len(unique), DIMENSIONS), np.float32)
                np.add.at(gradient, place, steps)
                gradient[unique == PAD] = 0
                move("vectors", gradient, (channel, unique))


def best_threshold(scores: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the gap between scores at which the F1 measure is highest."""
    order = np.argsort(-scores, kind="stable")
    hits, flagged = np.cumsum((toxic * weights)[order]), np.cumsum(weights[order])
    f1 = 2 * hits / (flagged + (toxic * weights).sum())
    f1[:-1][np.diff(scores[order]) == 0] = -1
    last = int(f1.argmax())
    below = scores[order[last + 1]] if last + 1 < len(order) else 0.0
    return float((scores[order[last]] + below) / 2)


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The batches' documents (``text``, ``_label``) as buckets, offsets and labels, about ``PORTION_WORDS`` at a time."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.concatenate([np.diff(offsets) for _, offsets, _ in held])
        return np.concatenate([ids for ids, _, _ in held], axis=1), np.concatenate([[0], np.cumsum(sizes)]), np.concatenate([toxic for *_, toxic in held])

    for batch in batches:
        labels, row = batch.column("_label").to_numpy(zero_copy_only=False).astype(np.float64), 0
        for ids, offsets in bucket_ids(batch.column("text")):
            rows = len(offsets) - 1
            held.append((ids[:, offsets[0] : offsets[-1]], offsets - offsets[0], labels[row : row + rows]))
            row += rows
            if sum(ids.shape[1] for ids, _, _ in held) >= PORTION_WORDS:
                yield joined()
                held.clear()
    if held:
        yield joined()


def labelled_documents(documents: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """The documents with a 0 or 1 in ``toxic``, as ``_label``, stored in the session's checkpoint folder.

    Every step of the training reads them again, so their texts are shuffled
    once, not once a step.  ``_place`` keeps the order that they came in.
    """
    path = f"{checkpoint_dir(documents.sparkSession)}/labelled-{uuid.uuid4().hex}"
    known = labels.filter(F.col("toxic").isin(0, 1)).select(key, F.col("toxic").cast("int").alias("_label"))
    placed = documents.withColumn("_place", F.monotonically_increasing_id())
    placed.join(known.hint("merge"), key).write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.parquet(path)


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> ConvolutionalModel:
    """Fits the network and the thresholds on all labelled documents (``text``, ``lang``; ``toxic``)."""
    labelled = labelled_documents(documents.select(key, "text", "lang"), labels, key)
    checked = F.pmod(F.xxhash64(key), F.lit(4)) == 0
    fitted = labelled.filter(~checked).select("_place", "text", "_label")
    sizes = {row["_label"]: row["count"] for row in fitted.groupBy("_label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    # Few documents stay together, since a task learns little from a handful.
    fitted = fitted.coalesce(max(1, (clean + toxic) // TASK_DOCUMENTS)).sortWithinPartitions("_place").select("text", "_label")

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((document_counts(*some) for some in portions(batches)), np.zeros((2, 2, BUCKETS + 1))).ravel()

    counts = summed_over_tasks(fitted, 4 * (BUCKETS + 1), count).reshape(2, 2, -1)
    model = first_model(counts, clean, toxic)
    model.thresholds = {None: 0.5}
    if not clean or not toxic:
        return model
    for _ in range(ROUNDS):
        shared = documents.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            """The change of each parameter times the task's documents, and their number."""
            own = shaped(flat(shared.value), shared.value)
            squares = {name: np.full_like(getattr(own, name), 1e-3) for name in PARAMETERS}
            rows = 0
            for some in portions(batches):
                fit(own, squares, *some)
                rows += len(some[2])
            return np.append((flat(own) - flat(shared.value)) * rows, rows)

        before = flat(model)
        moved = summed_over_tasks(fitted, len(before) + 1, learn)
        model = shaped(before + moved[:-1] / max(1, moved[-1]), model)
    model.thresholds = thresholds(labelled.filter(checked), model)
    return model


def thresholds(labelled: DataFrame, model: ConvolutionalModel) -> dict[str | None, float]:
    """The best threshold for each language with enough toxic documents, and for all others under None.

    Only the numbers of documents at each step of the score leave the tasks.
    """
    scored = labelled.select("lang", "_label", toxicity_score(labelled.sparkSession, model, "text").alias("score"))
    steps = scored.groupBy("lang", F.floor(F.col("score") * SCORE_STEPS).alias("step")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_label").alias("toxic"), F.avg("score").alias("score")
    )
    steps = steps.persist()
    every = steps.groupBy("step").agg(
        F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic"), (F.sum(F.col("score") * F.col("rows")) / F.sum("rows")).alias("score")
    )
    own = steps.groupBy("lang").agg(F.sum("toxic").alias("_toxic")).filter(F.col("_toxic") >= LANGUAGE_EXAMPLES).select("lang")

    def best(rows: pa.Table) -> float:
        number, toxic = rows["rows"].to_numpy().astype(float), rows["toxic"].to_numpy()
        return best_threshold(rows["score"].to_numpy(), toxic / number, number)

    total = every.toArrow()
    found: dict[str | None, float] = {None: 0.5}
    if sum(total["toxic"].to_pylist()) >= LANGUAGE_EXAMPLES:
        found[None] = best(total)
        table = steps.join(own, "lang").toArrow()
        for language in table["lang"].unique().to_pylist():
            found[language] = best(table.filter(pc.equal(table["lang"], language)))
    steps.unpersist()
    return found


def toxicity_score(spark: SparkSession, model: ConvolutionalModel, text: str) -> Column:
    """The score of the ``text`` column, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [shared.value.scores(ids, offsets) for ids, offsets in bucket_ids(texts)]
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return run(F.col(text))


def language_threshold(model: ConvolutionalModel, lang: str) -> Column:
    """The score from which on a document of the language in ``lang`` counts as toxic."""
    shared = F.lit(model.thresholds[None])
    for language, threshold in model.thresholds.items():
        if language is not None:
            shared = F.when(F.col(lang) == language, threshold).otherwise(shared)
    return shared


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside one fifth held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = in_fold("doc_id", 5, 0)
    model = train(documents.filter(~held_out), labels.filter(~held_out))
    scored = documents.select("doc_id", "lang", held_out.alias("held_out"), toxicity_score(spark, model, "text").alias("score"))
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= language_threshold(model, "lang")).alias("rejected"),
    )

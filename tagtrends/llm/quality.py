"""A quality classifier on random-indexing word vectors.

Every word bucket has a fixed random index vector with few non-zero cells.  A
word's own vector is the sum of the index vectors of its neighbours, over all
documents, so words used alike get like vectors without any training.  The
vectors of a document's words are pooled, and a two-layer network turns the
result into a probability.  The network is trained in numpy on a bounded
sample of labelled documents; a temperature fitted on a part that it did not
see makes its probabilities honest.

Words are runs of visible characters as written: case and attached symbols
tell good text from bad.

Defined results: null and empty texts get the probability of a text without
words; without labels of both classes every score is the share of good ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm.arrays import summed_over_tasks
from tagtrends.llm.labelled import in_fold, labelled_sample
from tagtrends.llm.words import mix, padded_buckets

BUCKETS = 1 << 15
DIMENSIONS = 32
NONZERO = 2  # cells of an index vector that are 1 or -1
WINDOW = 2  # neighbours on each side
# Words whose neighbours are added up at once.
CHUNK_WORDS = 1 << 19
FEATURES = 2 * DIMENSIONS + 2

HIDDEN = 32
STEPS = 3000
BATCH = 128
# Labelled documents of each class that the network is fitted on at most.
ROWS_PER_CLASS = 6000


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The cells (BUCKETS + 1, NONZERO) of each bucket's index vector and their signs; padding has none."""
    noise = mix(np.arange(1, (BUCKETS + 1) * NONZERO + 1, dtype=np.uint64)).reshape(-1, NONZERO)
    signs = np.where(noise >> np.uint64(63), 1.0, -1.0)
    signs[BUCKETS] = 0
    return (noise % np.uint64(DIMENSIONS)).astype(np.int64), signs


def neighbour_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Sums of neighbours' index vectors for each word bucket, as one flat array."""
    cells, signs = index_vectors()
    total = np.zeros((BUCKETS + 1) * DIMENSIONS)

    def add(ids: np.ndarray) -> None:
        for distance in range(1, WINDOW + 1):
            for word, neighbour in ((ids[distance:], ids[:-distance]), (ids[:-distance], ids[distance:])):
                for k in range(NONZERO):
                    at = word.astype(np.int64) * DIMENSIONS + cells[neighbour, k]
                    total[:] += np.bincount(at, weights=signs[neighbour, k], minlength=len(total))

    waiting, held = [], 0
    for batch in batches:
        for ids, _ in padded_buckets(batch.column(0), BUCKETS, WINDOW):
            waiting.append(ids[0])
            held += ids.shape[1]
            if held >= CHUNK_WORDS:
                add(np.concatenate(waiting))
                waiting, held = [], 0
    if waiting:
        add(np.concatenate(waiting))
    return total[: BUCKETS * DIMENSIONS]


def word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors for all word buckets from every document; padding and unseen words have zeros."""
    sums = summed_over_tasks(documents.select(text), BUCKETS * DIMENSIONS, neighbour_sums).reshape(BUCKETS, DIMENSIONS)
    lengths = np.linalg.norm(sums, axis=1, keepdims=True)
    vectors = np.divide(sums, lengths, out=np.zeros_like(sums), where=lengths > 0)
    common = vectors.mean(axis=0)
    vectors = np.where(lengths > 0, vectors - common, 0)
    return np.concatenate([vectors, np.zeros((1, DIMENSIONS))]).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of features per text: mean and spread of its words' vectors, their agreement and the log length."""
    found = [np.zeros((0, FEATURES), np.float32)]
    for ids, offsets in padded_buckets(texts, BUCKETS, 1):
        words = vectors[ids[0]]
        counts = np.maximum(np.diff(offsets) - 1, 1)[:, None]
        mean = np.add.reduceat(words, offsets[:-1]) / counts
        spread = np.sqrt(np.maximum(np.add.reduceat(words * words, offsets[:-1]) / counts - mean**2, 0))
        agreement = np.linalg.norm(mean, axis=1, keepdims=True)
        found.append(np.concatenate([mean, spread, agreement, np.log(counts) / 10], axis=1).astype(np.float32))
    return np.concatenate(found)


@dataclass
class TwoLayerNetwork:
    """Standardised features, a tanh layer, a logistic unit and a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        hidden = np.tanh((features - self.centre) / self.scale @ first + first_bias)
        return hidden @ second + second_bias[0]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -500, 500)))


def fit(features: np.ndarray, good: np.ndarray, weights: np.ndarray, seed: int = 5) -> TwoLayerNetwork:
    """Trains the network with Adam on the weighted log loss."""
    rng = np.random.default_rng(seed)
    features = features.astype(np.float64)
    share = float(np.average(good, weights=weights)) if len(good) else 0.5
    first = rng.normal(0, 1 / np.sqrt(FEATURES), (FEATURES, HIDDEN))
    layers = [first, np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log((share + 1e-3) / (1 - share + 1e-3))])]
    if not 0 < good.sum() < len(good):
        return TwoLayerNetwork(np.zeros(FEATURES), np.ones(FEATURES), layers)
    network = TwoLayerNetwork(features.mean(axis=0), features.std(axis=0) + 1e-6, layers)
    inputs = (features - network.centre) / network.scale
    moments = [[np.zeros_like(layer), np.zeros_like(layer)] for layer in layers]
    chances = weights / weights.sum()
    for step in range(1, STEPS + 1):
        some = rng.choice(len(good), BATCH, p=chances)
        hidden = np.tanh(inputs[some] @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3][0]))) - good[some]) / BATCH
        back = error[:, None] * layers[2] * (1 - hidden**2)
        gradients = [inputs[some].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], np.array([error.sum()])]
        for layer, moment, gradient in zip(layers, moments, gradients):
            moment[0] += 0.1 * (gradient - moment[0])
            moment[1] += 0.001 * (gradient**2 - moment[1])
            rate = 0.005 * (1 - step / (STEPS + 1))
            layer -= rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
    return network


def best_temperature(logits: np.ndarray, good: np.ndarray, weights: np.ndarray) -> float:
    """The temperature at which the weighted log loss of unseen documents is least."""
    choices = np.geomspace(0.25, 8, 61)
    signed = np.where(good > 0, logits, -logits)
    losses = [np.average(np.logaddexp(0, -signed / choice), weights=weights) for choice in choices]
    return float(choices[int(np.argmin(losses))])


def train(
    documents: DataFrame, labels: DataFrame, vectors: np.ndarray, key: str = "doc_id", rows_per_class: int = ROWS_PER_CLASS
) -> TwoLayerNetwork:
    """Fits network and temperature on labelled documents (``text``; ``quality``)."""
    sample, class_weights = labelled_sample(documents.select(key, "text"), labels, key, "quality", rows_per_class)
    shared = sample.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [row.tobytes() for row in pooled(batch.column("text"), shared.value)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("_label"), pa.array(features, pa.binary())], [key, "_label", "features"]
            )

    kind = sample.schema[key].dataType.simpleString()
    rows = sample.mapInArrow(run, f"{key} {kind}, _label int, features binary").toArrow().sort_by(key)
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    good = rows["_label"].to_numpy().astype(np.float64)
    weights = np.array([class_weights[int(label)] for label in good])
    checked = np.random.default_rng(3).random(len(good)) < 0.2
    network = fit(features[~checked], good[~checked], weights[~checked])
    if 0 < good[checked].sum() < checked.sum():
        network.temperature = best_temperature(network.logits(features[checked]), good[checked], weights[checked])
    return network


def quality_score(spark: SparkSession, network: TwoLayerNetwork, vectors: np.ndarray, text: str) -> Column:
    """The probability that the ``text`` column is of good quality."""
    shared = spark.sparkContext.broadcast((network, vectors))

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, words = shared.value
        for texts in batches:
            yield pa.array(model.probabilities(pooled(texts, words)).astype(np.float64))

    return run(F.col(text))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside one third held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = in_fold("doc_id", 3, 1)
    vectors = word_vectors(documents)
    network = train(documents, labels.filter(~held_out), vectors)
    return documents.select(
        "doc_id", held_out.alias("held_out"), quality_score(spark, network, vectors, "text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

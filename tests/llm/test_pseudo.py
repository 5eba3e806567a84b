import numpy as np
import pytest

from tagtrends.llm import pseudo

SCHEMA = "doc_id long, text string, n_words string"


@pytest.fixture(scope="module")
def texts(spark):
    # An invented language in which each word is settled by its neighbours.
    cycle = [f"w{i}" for i in range(12)]
    rows = [(i, " ".join(cycle[(i + k) % 12] for k in range(300)), "clash") for i in range(400)]
    odd = [(1000, None, None), (1001, "", None), (1002, "w1 " * 100_000, None), (1003, "w3", None)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_probabilities_of_all_words_sum_to_one():
    flat = np.random.default_rng(1).normal(0, 0.5, pseudo.SIZE).astype(np.float32)
    model, total = pseudo.views(flat), 0.0
    for word in range(pseudo.BUCKETS):
        ids = np.array([pseudo.BUCKETS, 5, word, 7, pseudo.BUCKETS, pseudo.BUCKETS, pseudo.BUCKETS], np.int32)
        ids = np.concatenate([[pseudo.BUCKETS], ids]).astype(np.int32)
        total += np.exp(pseudo.word_log_probabilities(model, ids)[3])
    assert total == pytest.approx(1, abs=1e-3)


def test_gradients_lower_the_loss():
    noise = np.random.default_rng(2)
    ids = np.concatenate([[pseudo.BUCKETS] * 2, np.tile(noise.integers(0, pseudo.BUCKETS, 20), 50), [pseudo.BUCKETS] * 2]).astype(np.int32)
    model, squares = pseudo.views(pseudo.frequency_model(np.ones(pseudo.BUCKETS))), pseudo.views(np.full(pseudo.SIZE, 1e-6, np.float32))
    before = pseudo.word_log_probabilities(model, ids).mean()
    for _ in range(60):
        pseudo.train_step(model, squares, ids, np.flatnonzero(ids < pseudo.BUCKETS))
    assert pseudo.word_log_probabilities(model, ids).mean() > before / 4


def test_neighbours_tell_more_than_frequencies(texts):
    portions = pseudo.word_portions(texts)
    counts = pseudo.bucket_counts(portions)
    assert counts.sum() == 400 * 300 + 100_001

    def mean(parameters):
        row = pseudo.score(texts.filter("doc_id < 1000"), "text", parameters).agg({"log_probability": "sum", "n_words": "sum"}).first()
        return row["sum(log_probability)"] / row["sum(n_words)"]

    assert mean(pseudo.train(portions, counts)) > 0.6 * mean(pseudo.frequency_model(counts))


def test_odd_rows_and_an_empty_table(texts):
    parameters = pseudo.train(pseudo.word_portions(texts.limit(0)), np.zeros(pseudo.BUCKETS))
    rows = {row.doc_id: row for row in pseudo.score(texts.filter("doc_id >= 1000"), "text", parameters).collect()}
    assert [(rows[i].n_words, rows[i].log_probability, rows[i].mean_log_probability) for i in (1000, 1001)] == [(0, 0.0, None)] * 2
    assert rows[1002].n_words == 100_000 and rows[1003].log_probability < 0
    assert pseudo.score(texts.limit(0), "text", parameters).collect() == []


def test_a_rare_word_is_less_likely_than_a_frequent_one_in_its_bucket(spark, monkeypatch):
    monkeypatch.setattr(pseudo, "PORTION_WORDS", 100)
    monkeypatch.setattr(pseudo, "SHARD_WORDS", 100)
    names = [f"v{i}" for i in range(5000)]
    _, hashes, _ = next(pseudo.word_hashes(pseudo.pa.array([" ".join(names)])))
    buckets = hashes[0] % np.uint64(pseudo.BUCKETS)
    frequent, rare = (names[i] for i in np.flatnonzero(buckets == buckets[0])[:2])
    rows = [(i, f"{frequent} " * 9, None) for i in range(111)] + [(1000, frequent, None), (1001, rare, None), (1001, rare, None), (None, None, None)]
    found = pseudo.likelihoods(spark.createDataFrame(rows, SCHEMA).drop("n_words")).collect()
    assert len(found) == len(rows)
    score = {row.doc_id: row.log_probability for row in found}
    assert score[1000] - score[1001] == pytest.approx(np.log(1000 / 2)) and score[None] == 0


def test_a_score_equals_its_plain_definition(spark):
    flat = np.random.default_rng(3).normal(0, 0.5, pseudo.SIZE).astype(np.float32)
    model = pseudo.views(flat)
    text = "one two three two"
    _, hashes, _ = next(pseudo.word_hashes(pseudo.pa.array([text])))
    ids = [int(word % pseudo.BUCKETS) for word in hashes[0].tolist()]

    def log_probability(hidden, weights, bias, wanted):
        logits = [sum(h * w for h, w in zip(hidden, weights[:, k])) + bias[k] for k in range(pseudo.CLASSES)]
        return logits[wanted] - np.log(sum(np.exp(one) for one in logits))

    expected = 0.0
    for place, word in enumerate(ids):
        context = np.zeros(pseudo.HIDDEN)
        for k, offset in enumerate(pseudo.OFFSETS):
            near = place + offset
            context += model["context"][k][ids[near] if 0 <= near < len(ids) else pseudo.BUCKETS]
        row, column = divmod(word, pseudo.CLASSES)
        expected += log_probability(np.tanh(context), model["first"], model["first_bias"], row)
        expected += log_probability(np.tanh(context + model["row"][row]), model["second"], model["second_bias"][row], column)
    found = pseudo.score(spark.createDataFrame([(text,)], "text string"), "text", flat).first()
    assert found.log_probability == pytest.approx(expected, rel=1e-4)


def test_scores_do_not_depend_on_how_the_scan_is_split(spark, monkeypatch):
    monkeypatch.setattr(pseudo, "PORTION_WORDS", 500)
    monkeypatch.setattr(pseudo, "SHARD_WORDS", 1000)
    rows = [(i, " ".join(f"w{(i * k) % 50}" for k in range(40))) for i in range(200)] + [(i, "the same text again") for i in range(200, 500)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    one, other = ({row.doc_id: row.log_probability for row in pseudo.likelihoods(texts.repartition(n)).collect()} for n in (2, 7))
    assert one.keys() == other.keys() and len(one) == 500
    assert all(one[i] == pytest.approx(other[i], rel=1e-3) for i in one)
    shards = pseudo.training_shards(pseudo.word_portions(texts)).collect()
    trained = [int((np.frombuffer(row.ids, np.int16) < pseudo.BUCKETS).sum()) for row in shards]
    assert sum(trained) == 200 * 40 + 300 * 4 and max(trained) < 2 * min(trained)

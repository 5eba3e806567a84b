import numpy as np
import pytest

from tagtrends.llm import vantage

SCHEMA = "id long, vector array<float>, rank string"


def by_hand(rows, asks, k):
    usable = [(i, np.array(v, float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    return {
        i: sorted(((-float((v * w).sum()), j) for j, w in usable if j != i))[:k] for i, v in usable if asks(i)
    }


@pytest.fixture(scope="module")
def rows():
    noise = np.random.default_rng(2)
    vectors = noise.normal(size=(900, 8)) * noise.uniform(0.2, 3, (900, 1))
    vectors[300:420] = vectors[300]  # many ties
    found = [(i, [float(np.float32(x)) for x in v], "kept") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0] * 7 + [None], [float("inf")] + [1.0] * 7]
    return found + [(2000 + i, v, None) for i, v in enumerate(odd)]


def test_exact_search_equals_brute_force(spark, rows, monkeypatch):
    for name, value in (("SHARD_ROWS", 200), ("QUERY_ROWS", 40), ("LEAF_ROWS", 16)):
        monkeypatch.setattr(vantage, name, value)
    expected = by_hand(rows, lambda i: i % 5 == 0, 7)
    found = vantage.nearest(spark.createDataFrame(rows, SCHEMA), "id", "vector", vantage.F.col("id") % 5 == 0, 7).collect()
    assert len(found) == 7 * len(expected)
    for row in found:
        score, name = expected[row.query_id][row.rank - 1]
        assert (row.id, row.score) == (name, pytest.approx(-score, abs=1e-9))


def test_every_shard_is_searched_when_shards_lie_in_many_partitions(spark, rows, monkeypatch):
    monkeypatch.setattr(vantage, "SHARD_ROWS", 100)
    monkeypatch.setattr(vantage, "QUERY_ROWS", 40)
    settings = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    expected = by_hand(rows, lambda i: i % 5 == 0, 7)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = vantage.nearest(spark.createDataFrame(rows, SCHEMA), "id", "vector", vantage.F.col("id") % 5 == 0, 7).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {(row.query_id, row.rank, row.id) for row in found} == {
        (query, rank, name) for query, nearest in expected.items() for rank, (_, name) in enumerate(nearest, 1)
    }


def test_a_larger_factor_visits_less_and_still_finds_most(rows, monkeypatch):
    monkeypatch.setattr(vantage, "LEAF_ROWS", 16)
    noise = np.random.default_rng(4)
    points = np.repeat(noise.normal(size=(40, 8)) * 5, 30, axis=0) + noise.normal(size=(1200, 8)) * 0.1
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids, compared, recalls = np.arange(1200), [], []
    truth = None
    for factor in (1.0, 2.0):
        seen = []

        class Counting(vantage.Search):
            def compare(self, some, queries):
                seen.append(len(some) * len(queries))
                super().compare(some, queries)

        found = Counting(points, ids, points, ids, 10, factor).found
        truth = found if truth is None else truth
        compared.append(sum(seen))
        recalls.append(np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, truth)]))
    assert compared[1] < compared[0] < 1200 * 1200 and recalls[1] >= 0.9


def test_fewer_candidates_than_asked_for(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0], None), (2, [0.5, 0.0], None)], SCHEMA)
    found = vantage.nearest(two, "id", "vector", vantage.F.lit(True), 20).orderBy("query_id").collect()
    assert [(row.query_id, row.rank, row.id, row.score) for row in found] == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert vantage.nearest(two.limit(0), "id", "vector", vantage.F.lit(True)).collect() == []

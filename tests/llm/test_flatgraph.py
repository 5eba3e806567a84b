import numpy as np
import pytest

from tagtrends.llm import flatgraph

SCHEMA = "id long, vector array<float>, label int, links string"


def made_rows():
    noise = np.random.default_rng(6)
    middles = noise.normal(size=(60, 16))
    vectors = [m + noise.normal(size=16) * 0.09 * m.std() for m in middles for _ in range(6)]
    vectors += [middles[0] + noise.normal(size=16) * 0.09 * middles[0].std() for _ in range(150)]  # one large group
    vectors += [vectors[3]] * 5 + list(noise.normal(size=(200, 16)))
    rows = [(i * 3 % 1009, [float(np.float32(x)) for x in v], i % 2 if i < 360 else 1, "kept") for i, v in enumerate(vectors)]
    odd = [(None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([1.0] * 15 + [None], 1), (rows[4][1], None)]
    return rows + [(2000 + i, v, label, None) for i, (v, label) in enumerate(odd)]


def by_hand(rows, cosine):
    links, parent = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for label in {0, 1}:
        own = [(i, np.array(v, float)) for i, v, found, _ in rows if found == label and v and None not in v and np.isfinite(v).all() and any(v)]
        points = np.stack([v / np.linalg.norm(v) for _, v in own])
        near = points @ points.T >= cosine
        for a, b in zip(*np.nonzero(near)):
            if a != b:
                links[own[a][0]] += 1
                low, high = sorted((root(own[a][0]), root(own[b][0])))
                parent[high] = low
    return {i: (links[i], root(i)) for i in links}


@pytest.mark.parametrize("block", [1024, 64])
def test_links_and_components_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(flatgraph, "SHARD_ROWS", 150)
    monkeypatch.setattr(flatgraph, "BLOCK_ROWS", block)
    rows = made_rows()
    found = flatgraph.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), "id", "vector", "label").collect()
    assert len(found) == len(rows)
    assert {row.id: (row.n_links, row.component_id) for row in found} == by_hand(rows, 0.98)


def test_rare_links_across_borders_count_at_both_ends(spark, monkeypatch):
    monkeypatch.setattr(flatgraph, "SHARD_ROWS", 60)
    noise = np.random.default_rng(12)
    points = flatgraph.unit(noise.normal(size=(1500, 24)))
    for i in range(0, 400, 2):  # pairs just within range, many of them divided by a border
        aside = noise.normal(size=24)
        aside -= (aside @ points[i]) * points[i]
        points[i + 1] = points[i] * 0.981 + aside / np.linalg.norm(aside) * np.sqrt(1 - 0.981**2)
    rows = [(i, v.tolist(), 1, None) for i, v in enumerate(points)]
    found = flatgraph.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), "id", "vector", "label").collect()
    assert {row.id: (row.n_links, row.component_id) for row in found} == {i: (int(i < 400), i - i % 2 if i < 400 else i) for i in range(1500)}


def test_the_search_finds_all_in_range_over_few_links():
    noise = np.random.default_rng(8)
    points = flatgraph.unit(np.concatenate([noise.normal(size=(1, 32)) + noise.normal(size=(300, 32)) * 0.1, noise.normal(size=(50, 32))]))
    similar = points @ points.T
    reach = np.quantile(similar, 0.3)
    links = flatgraph.pruned_graph(similar, reach)
    assert links.sum() < 0.3 * len(points) ** 2
    seen = flatgraph.range_search(similar, links, reach)
    close = similar >= np.cos(np.arccos(reach) / 2)
    assert seen[close].all()


def test_a_recall_below_one_is_noticed(spark):
    rows = spark.createDataFrame([(i, 1, [1.0, i / 1000], 1) for i in range(20)], "_member long, _label int, _vector array<float>, _copies long")
    counted = spark.createDataFrame([(i, 19 if i else 9) for i in range(20)], "member long, links long")
    assert flatgraph.recall(rows, counted, rows.limit(3), 0.98) == pytest.approx(1 - 10 / 380)


def test_empty_table(spark):
    assert flatgraph.near_duplicate_vectors(spark.createDataFrame([], SCHEMA), "id", "vector", "label").collect() == []

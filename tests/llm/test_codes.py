import numpy as np
import pytest

from tagtrends.llm import codes

SCHEMA = "id long, vector array<float>, `_row` string"


def by_hand(vectors, parts, entries, rounds):
    """Plain product quantisation with Python integers."""
    width = len(vectors[0]) // parts
    whole = [[int(np.floor(1024 * float(x))) for x in v] for v in vectors]
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in whole]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut:
                members.setdefault(near(v[p], books[p])[1], []).append(v[p])
            for i, group in members.items():
                books[p][i] = [sum(column) // len(group) for column in zip(*group)]
    return [[near(v[p], books[p]) for p in range(parts)] for v in cut], books


def test_codes_equal_a_plain_computation(spark):
    noise = np.random.default_rng(3)
    vectors = np.float32(noise.normal(size=(300, 12)))
    vectors[50:90] = vectors[50]  # repeated rows, so that entries tie
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(vectors)]
    odd = [(900, None, None), (901, [1.0, float("nan")] * 6, None), (902, [None] + [1.0] * 11, None), (903, [float("inf")] * 12, None)]
    coded, books = codes.encode(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), "id", "vector", 4, 16, 3)
    expected, expected_books = by_hand(vectors, 4, 16, 3)
    assert books.tolist() == expected_books
    found = {row.id: row for row in coded.collect()}
    assert sorted(found) == list(range(300)) and found[7]["_row"] == "kept"
    for i, parts in enumerate(expected):
        assert list(found[i]["_code"]) == [entry for _, entry in parts]
        assert found[i]["_error"] == sum(distance for distance, _ in parts)


def test_the_transform_keeps_distances_and_orders_sign_changes():
    points = np.random.default_rng(1).integers(-99, 99, (20, 11))
    found = codes.walsh_hadamard(points)
    assert found.shape == (20, 16)
    assert (((found[0] - found) ** 2).sum(axis=1) == 16 * ((points[0] - points) ** 2).sum(axis=1)).all()
    signs = np.sign(codes.walsh_hadamard(np.eye(8, dtype=np.int64)))
    assert [(np.diff(signs[:, k]) != 0).sum() for k in range(8)] == list(range(8))


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [0.5], None), (2, [0.5, 1.0, 2.0, 3.0, 4.0], None), (None, [], None)]])
def test_odd_tables(spark, rows):
    coded, _ = codes.encode(spark.createDataFrame(rows, SCHEMA), "id", "vector")
    assert [row["_error"] for row in coded.collect()] == [0 for _, v, _ in rows if v is not None]


def test_labels_share_their_error(spark, tmp_path):
    noise = np.random.default_rng(5)
    rows = [(i, noise.normal(size=8).tolist(), [None, 1, 2][i % 3]) for i in range(400)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = codes.embedding_codes(spark, str(tmp_path)).collect()
    totals = {k: sum(row.error for row in found if row.vec_id % 3 == k) for k in range(3)}
    assert len(found) == 400 and all(row.label_error == totals[row.vec_id % 3] and len(row.code) == 8 for row in found)

import random
import re

import pytest

from tagtrends.llm import jaccard

SCHEMA = "id long, text string, class_id string"


def made_texts():
    chooser = random.Random(3)

    def word():
        return "".join(chooser.choice("abcdefgh") for _ in range(3))

    passage = [word() for _ in range(60)]
    texts = []
    for size in [300, 80, 40, 12, 200]:
        base = [word() for _ in range(size)]
        for changes in range(12):
            copy = list(base)
            for _ in range(changes * size // 150):
                copy[chooser.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(150)] + passage) for _ in range(40)]  # share a passage only
    texts += [texts[0]] * 30 + ["one two", "one two", "one  two", "one", "", "  \n", None, "x " * 50_000]
    return texts


def by_hand(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", text or "")
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent, links = list(range(len(sets))), [0] * len(sets)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one == other or len(one & other) >= 0.8 * len(one | other) > 0:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (links[i], root(i)) for i in range(len(sets))}


@pytest.mark.parametrize("block", [1024, 5])
def test_links_and_classes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BUCKET_BLOCK", block)
    monkeypatch.setattr(jaccard, "GROUP_BLOCK", block)
    texts = made_texts()
    rows = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], SCHEMA)
    found = jaccard.near_duplicate_classes(rows, "id", "text").collect()
    assert len(found) == len(texts)
    assert {row.id: (row.n_links, row.class_id) for row in found} == by_hand(texts)


def test_bands_reach_the_recall_with_as_many_rows_as_possible():
    for recall in (0.9, 0.99, 0.9995):
        bands, rows = jaccard.bands_for(0.8, recall, 256)
        assert 1 - (1 - 0.8**rows) ** bands >= recall and bands * rows <= 256
    assert jaccard.bands_for(0.8, 0.9995, 256) == (33, 7)


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a b c d e f", None), (1, "a b c d e f", None), (None, "a", None)], SCHEMA)
    assert [(row.id, row.class_id, row.n_links) for row in jaccard.near_duplicate_classes(rows, "id", "text").collect()] == [(1, 1, 1)] * 2
    assert jaccard.near_duplicate_classes(rows.limit(0), "id", "text").collect() == []


def test_rows_with_null_and_repeated_keys_are_told_apart(spark, tmp_path):
    one, other = "a b c d e f g", "h i j k l m n"
    rows = [(7, one), (7, one), (7, other), (None, other), (None, "o p q"), (None, "r s t"), (None, "r s t"), (3, one)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(row) for row in jaccard.document_classes(spark, str(tmp_path)).collect()]
    expected = [(7, 3, 2), (7, 3, 2), (3, 3, 2), (7, 7, 1), (None, 7, 1), (None, None, 0), (None, None, 1), (None, None, 1)]
    assert sorted(found, key=str) == sorted(expected, key=str)

from collections import defaultdict

import pytest

from tagtrends.llm import mixing

SCHEMA = "doc_id long, text string, source string, copies string, threshold int"


def targets_by_hand(sizes):
    names = sorted(name for name in sizes if name is not None) + [None] * (None in sizes)
    weights = {name: (5, 2, 1)[place % 3] for place, name in enumerate(names)}
    free, targets, total = set(names), {}, sum(sizes.values())
    while free:
        left, weight = total - sum(targets.values()), sum(weights[name] for name in free)
        full = {name for name in free if left * weights[name] / weight > 3 * sizes[name]}
        targets |= {name: 3 * sizes[name] if name in full else left * weights[name] / weight for name in full or free}
        free -= full or free
    return targets


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, "w " * (1 + i * 7 % 13), f"s{min(i % 40, 6)}", "mine", 4) for i in range(3000)]
    rows += [(9001, None, "s1", None, None), (9002, "", None, None, None), (9003, "some words\there", None, None, None), (9004, "w", "tiny", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_meet_their_targets(documents):
    sized, budgets = mixing.mix_budgets(documents, "doc_id", "source", mixing.word_count("text"))
    found = mixing.attach(sized, budgets).withColumn("taken", mixing.copies_taken(mixing.F.col("_point"))).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in found:
        sizes[row._source] += row._size
        taken[row._source] += row._size * row.taken
        assert 0 <= row.taken <= 3
    targets = targets_by_hand(sizes)
    assert {row._source for row in found} == {f"s{i}" for i in range(7)} | {None, "tiny"}
    for row in found:
        assert row.target == pytest.approx(targets[row._source]) and row.source_size == sizes[row._source]
        assert abs(taken[row._source] - row.target) <= 13


def test_a_larger_budget_contains_a_smaller_one(documents):
    def chosen(weights):
        sized, budgets = mixing.mix_budgets(documents, "doc_id", "source", mixing.word_count("text"), weights)
        rows = mixing.attach(sized, budgets).filter("_source = 's6'").filter(mixing.copies_taken(mixing.F.col("_point")) > 0)
        return {row._key for row in rows.collect()}

    small, large = chosen((9.0, 9.0, 1.0)), chosen((2.0, 2.0, 1.0))
    assert small <= large or large <= small


def test_rows_repeat_and_keep_their_columns(documents):
    mixed = mixing.mix(documents, "doc_id", "source", mixing.word_count("text"))
    assert mixed.schema == documents.schema
    rows = mixed.collect()
    assert sum(row.doc_id == 9004 for row in rows) == 3
    assert sorted(rows, key=str) == sorted(mixing.mix(documents, "doc_id", "source", mixing.word_count("text")).collect(), key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(empty, "doc_id", "source", mixing.word_count("text")).collect() == []

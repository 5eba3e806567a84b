import random

import pytest

from tagtrends.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(counts, lead=2):
    found = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if one_apart(word, other)]
        best = min(near, default=(0, None))
        found[word] = (len(near), *((best[1], -best[0]) if near and -best[0] >= lead * n else (None, None)))
    for word in counts:
        root = word
        while found[root][1]:
            root = found[root][1]
        found[word] += (root,)
    return found


def test_forms_equal_comparing_all_words(spark):
    chooser = random.Random(7)
    words = {"".join(chooser.choice("abß") for _ in range(chooser.randrange(0, 8))) for _ in range(400)}
    counts = {word: chooser.choice([1, 2, 2, 5, 11, 30, 90]) for word in sorted(words)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = {row.word: (row.n_near, row.form, row.form_n, row.root) for row in spelling.word_forms(rows).collect()}
    assert found == by_hand(counts)


def test_counting_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 2)
    texts = ["Maison MAISON, maison2maison", "ÉTÉ-été Étés étés étés", None, "", "abcd abcd abcd abcd", "maisons " * 2]
    rows = spark.createDataFrame([(text, "x") for text in texts], "text string, word string")
    found = {row.word: row.n for row in spelling.count_words(rows, "text", 4, 3).collect()}
    assert found == {"maison": 4, "abcd": 4}
    assert spelling.count_words(rows.limit(0), "text").collect() == []


@pytest.mark.parametrize("long", [1, 150_000])
def test_words_of_any_length(spark, long):
    rows = spark.createDataFrame([("y" * long, 9), ("y" * (long + 1), 3), ("y" * (long + 3), 3)], "word string, n long")
    found = {len(row.word): (row.n_near, len(row.root)) for row in spelling.word_forms(rows).collect()}
    assert found == {long: (1, long), long + 1: (1, long), long + 3: (0, long + 3)}


def test_no_words(spark):
    assert spelling.word_forms(spark.createDataFrame([], "word string, n long")).collect() == []

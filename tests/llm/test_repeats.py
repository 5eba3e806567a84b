import random
from collections import Counter

import pytest

from tagtrends.llm import repeats


def by_hand(texts, window):
    split = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(words[i : i + window]) for words in split for i in range(len(words) - window + 1))
    found = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        found.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return found


def made_texts():
    chooser = random.Random(11)

    def some(n):
        return [chooser.choice("abcdefghijklmnopqrstuvwxyz") + chooser.choice("aeiou") for _ in range(n)]

    passage, phrase = some(30), some(14)
    texts = [" ".join(some(chooser.randrange(60)) + passage[: chooser.randrange(31)] + some(20)) for _ in range(40)]
    texts += ["\t".join(some(5) + phrase + some(9)) + "\n" for _ in range(120)]  # one phrase in many surroundings
    texts += [texts[3]] * 3 + [" ".join(["so", "on"] * 70), " ".join(["one"] * 200), "é  à b " * 9]
    return texts + [None, "", " \n", "two words", "two words"]


@pytest.mark.parametrize("shard", [10, 20_000])
@pytest.mark.parametrize("window", [12, 3])
def test_removed_words_equal_brute_force(spark, monkeypatch, window, shard):
    monkeypatch.setattr(repeats, "SHARD_PIECES", shard)
    texts = made_texts()
    keys = [None if i % 9 == 0 else i // 2 for i in range(len(texts))]  # repeated and null keys
    rows = spark.createDataFrame([(i, k, t, "x") for i, (k, t) in enumerate(zip(keys, texts))], "at int, id int, text string, words string")
    found = repeats.without_repeats(rows.repartition(3), "id", "text", window).orderBy("row.at").collect()
    assert [(row.n_words, row.n_removed, row.kept) for row in found] == by_hand(texts, window)
    assert {row.row.words for row in found} == {"x"}


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "id int, text string"), "id", "text").collect() == []

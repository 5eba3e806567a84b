import numpy as np
import pytest

from tagtrends.llm.wordindex import WordIndex


def by_hand(text, weights, start, end, depth, least):
    lengths = []
    for i in range(start, end):
        longest = 0
        for n in range(1, min(depth, end - i) + 1):
            phrase = text[i : i + n].tolist()
            if sum(int(w) for j, w in enumerate(weights) if text[j : j + n].tolist() == phrase) < least:
                break
            longest = n
        lengths.append(longest)
    return lengths


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 11])
@pytest.mark.parametrize("letters", [1, 2, 9])
def test_matching_statistics_equal_brute_force(depth, letters):
    chooser = np.random.default_rng(depth * 10 + letters)
    sizes = [0, 1, 40, 25, 13]
    parts = [chooser.integers(1, letters + 1, n) for n in sizes]
    parts[3][:12] = parts[2][20:32]
    text = np.concatenate([np.append(part, 0) for part in parts])
    ends = np.cumsum([n + 1 for n in sizes]) - 1
    starts = ends - sizes
    weights = np.repeat([1, 1, 1, 1, 2], [n + 1 for n in sizes])
    found = WordIndex(text, weights, depth).matches(text, starts, ends)
    for start, end in zip(starts, ends):
        assert found[start:end].tolist() == by_hand(text, weights, start, end, depth, 2)


def test_searching_for_other_texts_and_an_empty_index():
    text = np.array([1, 2, 3, 0, 1, 2, 4, 0])
    index = WordIndex(text, np.ones(8, np.int64), 4)
    assert index.matches(np.array([4, 1, 2, 1]), np.array([0]), np.array([4])).tolist() == [0, 2, 1, 1]
    assert WordIndex(text[:1] * 0, np.ones(1, np.int64), 4).matches(text[:0], text[:0], text[:0]).tolist() == []

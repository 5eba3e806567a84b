import numpy as np
import pyarrow as pa

from tagtrends.llm import words


def hashed(texts, **options):
    found = []
    for first, hashes, offsets in words.word_hashes(pa.array(texts, pa.string()), **options):
        assert first == len(found)
        found += [hashes[:, a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    return found


def test_equal_words_and_only_they_have_equal_hashes(monkeypatch):
    texts = ["a b  a", "", None, " x\ty\n", "é é b", " ", "ab", "a" * 5000, "long " * 3000, "b"]
    monkeypatch.setattr(words, "SLICE_BYTES", 64)
    by_word = {}
    for text, hashes in zip(texts, hashed(texts)):
        own = (text or "").split()
        assert len(own) == len(hashes[0])
        for word, value in zip(own, hashes[0]):
            assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)


def test_sliced_column():
    column = pa.array(["skipped words", "one two", "three"], pa.string()).slice(1)
    (_, hashes, offsets), = words.word_hashes(column)
    assert offsets.tolist() == [0, 2, 3]
    assert hashes[0].tolist() == sum((x[0] for x in hashed(["one two", "three"])), [])


def test_folded_letters_and_prefixes():
    (folded,), (plain,) = hashed(["Idiot! (idiots)"], letters=words.FOLDED, prefix=4), hashed(["idiot idiots"], prefix=4)
    assert folded == plain
    assert plain[1][0] == plain[1][1] and plain[0][0] != plain[0][1]


def test_padding_divides_texts():
    (ids, offsets), = words.padded_buckets(pa.array(["a b", None, "c"], pa.string()), 100, 2)
    assert offsets.tolist() == [0, 4, 6, 9]
    assert np.flatnonzero(ids[0] == 100).tolist() == [2, 3, 4, 5, 7, 8]

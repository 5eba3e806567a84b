"""A compressed full-text index over sequences of word numbers.

The index keeps the Burrows-Wheeler transform of its texts in a wavelet matrix:
one bit for each word and each bit of the word numbers, with running counts.
Backward search finds all places of a phrase by reading it from its last word
to its first.  Phrases count up to a greatest length, so texts are sorted by
that many words only.
"""

from __future__ import annotations

import numpy as np


class BitRow:
    """Bits with fast counts of the ones before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)]).astype(np.int32)

    def ones(self, places: np.ndarray) -> np.ndarray:
        block = places >> 6
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & mask)


class WordIndex:
    """Finds repeated phrases of up to ``depth`` words in ``text``, an array of numbers from 0 on.

    ``weights`` says how often the text at each place counts.
    """

    def __init__(self, text: np.ndarray, weights: np.ndarray, depth: int):
        self.size, self.depth = len(text), depth
        order, self.shared = _sorted_places(text, depth)
        self.counts = np.concatenate([[0], np.cumsum(weights[order])])
        last = text[order - 1]
        self.levels, self.zeros = [], []
        for bit in reversed(range(max(int(text.max(initial=0)).bit_length(), 1))):
            ones = (last >> bit) & 1 == 1
            self.levels.append((bit, BitRow(ones)))
            self.zeros.append(len(last) - int(ones.sum()))
            last = np.concatenate([last[~ones], last[ones]])
        sizes = np.bincount(text, minlength=1)
        self.first = np.cumsum(sizes) - sizes
        self.first -= self._place(np.arange(len(sizes)), np.zeros(len(sizes), np.int64))
        self._wider()

    def _place(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the wavelet matrix leads from ``places`` by the bits of ``words``."""
        for (bit, row), zeros in zip(self.levels, self.zeros):
            ones = row.ones(places)
            places = np.where((words >> bit) & 1 == 1, zeros + ones, places - ones)
        return places

    def _wider(self) -> None:
        """For every border between neighbours in the order: the range around it that shares as many words."""
        at = np.arange(self.size + 1)
        self.low, self.high = np.zeros(self.size + 1, np.int32), np.full(self.size + 1, self.size, np.int32)
        for words in range(1, self.depth):
            less = self.shared < words
            low = np.maximum.accumulate(np.where(less, at, 0))
            high = np.minimum.accumulate(np.where(less, at, self.size)[::-1])[::-1]
            if words == self.depth - 1:
                self.nearly = low.astype(np.int32), np.append(high[1:], self.size).astype(np.int32)
            here = self.shared == words
            self.low[here], self.high[here] = low[here], high[here]
        if self.depth == 1:
            self.nearly = np.zeros(self.size + 1, np.int32), np.full(self.size + 1, self.size, np.int32)

    def matches(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int = 2) -> np.ndarray:
        """Matching statistics: for each place, the words from there on that the index holds ``least`` times.

        Streams the parts ``starts`` to ``ends`` of ``text`` side by side from
        their last words to their first.  Lengths stop at the index's depth.
        """
        found = np.zeros(len(text), np.int32)
        part = np.flatnonzero(ends > starts)
        at, start = ends[part] - 1, starts[part]
        low, high, length = np.zeros(len(at), np.int64), np.full(len(at), self.size), np.zeros(len(at), np.int64)
        while len(at):
            full = np.flatnonzero(length == self.depth)
            low[full], high[full] = self.nearly[0][low[full]], self.nearly[1][low[full]]
            length[full] -= 1
            words = text[at]
            both = self._place(np.concatenate([words, words]), np.concatenate([low, high])) + np.tile(self.first[words], 2)
            new_low, new_high = both[: len(at)], both[len(at) :]
            fits = self.counts[new_high] - self.counts[new_low] >= least
            border = np.where(self.shared[low] >= self.shared[high], low, high)
            kept = np.maximum(self.shared[border], 0)
            moves = fits | (length == 0)
            low, high = np.where(fits, new_low, self.low[border]), np.where(fits, new_high, self.high[border])
            length = np.where(fits, length + 1, np.where(moves, 0, kept))
            found[at[fits]] = length[fits]
            at = at - moves
            going = at >= start
            if not going.all():
                at, start, low, high, length = at[going], start[going], low[going], high[going], length[going]
        return found


def _sorted_places(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All places ordered by the ``depth`` words from there, and how many words neighbours share.

    Ranks by 1, 2, 4 and more words follow from each other.  The second array
    has one more cell than the text; its ends are -1.
    """
    size, width = len(text), 1
    ranks = [(1, np.append(np.unique(text, return_inverse=True)[1], -1))]

    def joined(rank: np.ndarray, distance: int) -> np.ndarray:
        later = rank[np.minimum(np.arange(size) + distance, size)] + 1
        return np.append(np.unique(rank[:-1] * (size + 1) + later, return_inverse=True)[1], -1)

    while width * 2 <= depth:
        ranks.append((width * 2, joined(ranks[-1][1], width)))
        width *= 2
    last = ranks[-1][1] if width == depth else joined(ranks[-1][1], depth - width)
    order = np.argsort(last[:-1], kind="stable")
    above, below = order[:-1], order[1:]
    shared = np.zeros(max(size - 1, 0), np.int64)
    for words, rank in reversed(ranks):
        shared += words * (rank[np.minimum(above + shared, size)] == rank[np.minimum(below + shared, size)])
    return order, np.concatenate([[-1], np.minimum(shared, depth), [-1]])[: size + 1]

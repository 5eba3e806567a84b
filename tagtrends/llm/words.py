"""Vectorised word splitting and hashing of Arrow string columns.

A word is a longest run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return.  Words are turned into 64-bit hashes with
numpy over the column's own byte buffer, without creating a Python string per
word.  Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time; keeps the intermediate arrays in the caches.
SLICE_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Lower-case ASCII letters; punctuation and control characters divide words.
FOLDED = np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (splitmix64's finaliser) over uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its rows; a null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def _hash_slice(data: np.ndarray, row_starts: np.ndarray, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of ``data`` and each word's first byte; a row start also starts a word."""
    solid = ~_SPACE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    inner = row_starts[row_starts < len(data)]
    opens[inner] = solid[inner]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros((1 + (prefix > 0), 0), np.uint64), starts
    first = starts[0]
    widths = np.diff(np.append(starts, len(data)))
    place = np.arange(first, len(data)) - np.repeat(starts, widths)
    powers = np.cumprod(np.full(int(widths.max()), _BASE, dtype=np.uint64))
    terms = (data[first:].astype(np.uint64) + np.uint64(1)) * powers[place]
    terms[~solid[first:]] = 0
    sums = [np.add.reduceat(terms, starts - first)]
    if prefix:
        terms[place >= prefix] = 0
        sums.append(np.add.reduceat(terms, starts - first) + np.uint64(1))
    return mix(np.stack(sums)), starts


def word_hashes(
    texts: pa.Array, letters: np.ndarray | None = None, prefix: int = 0
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields ``(first_row, hashes, offsets)`` for consecutive groups of rows.

    ``hashes[0, offsets[i]:offsets[i + 1]]`` are the words of row
    ``first_row + i`` in order; with ``prefix``, ``hashes[1]`` has the hashes
    of each word's first ``prefix`` bytes.  ``letters`` maps every byte to
    the one that counts in its place, such as :data:`FOLDED`.  A group holds
    about ``SLICE_BYTES`` of text, or one longer row; rows are never divided.
    """
    data, offsets = text_bytes(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        base = offsets[row]
        part = data[base : offsets[end]]
        hashes, starts = _hash_slice(part if letters is None else letters[part], offsets[row:end] - base, prefix)
        yield row, hashes, np.searchsorted(starts, offsets[row : end + 1] - base)
        row = end


def padded_buckets(
    texts: pa.Array, buckets: int, tail: int, letters: np.ndarray | None = None, prefix: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per group of rows: the buckets of their words and the rows' offsets.

    Buckets go from 0 to ``buckets`` - 1; each row ends with ``tail`` times the
    padding bucket ``buckets``, so that a window around a word never mixes
    two texts and a text without words still has a place.  With ``prefix`` a
    second row of buckets stands for the words' first bytes.
    """
    for _, hashes, offsets in word_hashes(texts, letters, prefix):
        counts = np.diff(offsets)
        padded = np.concatenate([[0], np.cumsum(counts + tail)])
        ids = np.full((len(hashes), padded[-1]), buckets, dtype=np.int32)
        ids[:, np.arange(hashes.shape[1]) + np.repeat(np.arange(len(counts)) * tail, counts)] = hashes % np.uint64(buckets)
        yield ids, padded

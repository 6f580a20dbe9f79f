"""Words, word hashes and word shingles of whole texts, computed over arrays of bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts are read straight from Arrow's UTF-8 buffers
in slices of bounded size, so no Python string is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_SHINGLE_BASE = 0xC2B2AE3D27D4EB4F | 1
_powers = np.ones(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit, and no two inputs collide."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        table = np.full(max(n, _BLOCK), _BASE, np.uint64)
        table[0] = 1
        _powers = np.multiply.accumulate(table)
    return _powers


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, row offsets)`` for consecutive rows of at most ``limit`` bytes.

    A null text counts as empty; a single text longer than ``limit`` gets a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (plus the total)."""
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(data, 32, out=inside[:-1])
    inside[:-1] &= (data - np.uint8(9)) > 4
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[edges] |= inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each word, equal for equal bytes wherever the word stands."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, "right")))
        base = int(starts[i])
        powers = _power_table(int(ends[j - 1]) - base + 1)
        sums = np.zeros(int(ends[j - 1]) - base + 1, np.uint64)
        np.cumsum((data[base:ends[j - 1]].astype(np.uint64) + np.uint64(1)) * powers[:len(sums) - 1], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        # dividing by the power at its start makes a hash independent of position
        out[i:j] = (sums[b] - sums[a]) * _inverse_powers(a)
        i = j
    return mix(out)


_inverses = np.ones(0, np.uint64)


def _inverse_powers(at: np.ndarray) -> np.ndarray:
    global _inverses
    need = int(at.max()) + 1 if len(at) else 0
    if len(_inverses) < need:
        table = np.full(max(need, _BLOCK), pow(_BASE, -1, 1 << 64), np.uint64)
        table[0] = 1
        _inverses = np.multiply.accumulate(table)
    return _inverses[at]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + (((data - np.uint8(65)) < 26).astype(np.uint8) << 5)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; of the whole text if it has fewer, none if it has none."""
    n = len(words)
    if n == 0:
        return words
    size_used = min(size, n)
    out = np.zeros(n - size_used + 1, np.uint64)
    for i in range(size_used):
        out *= np.uint64(_SHINGLE_BASE)
        out += words[i:n - size_used + 1 + i]
    return mix(out + np.uint64(size_used))


def rows_of_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, hashes of its words in order)`` for every row, also for empty ones."""
    for first, data, offsets in text_slices(texts):
        if lower:
            data = lower_ascii(data)
        starts, ends, at = word_bounds(data, offsets)
        hashes = hash_words(data, starts, ends)
        for k in range(len(offsets) - 1):
            yield first + k, hashes[at[k]:at[k + 1]]

"""Words, hashes and shingle sets of whole text batches, computed with numpy over UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z. Hashes have 64 bits and depend only on the word's bytes, so they agree
between tasks, attempts and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ORDER = np.uint64(0x2545F4914F6CDD1D)


class _Powers:
    """Powers of an odd number modulo 2^64, grown to the longest chunk seen by a process."""

    def __init__(self, base: int):
        self.base, self.table = base, np.ones(1, np.uint64)

    def __reduce__(self):
        return _Powers, (self.base,)  # tasks build their own table

    def up_to(self, size: int) -> np.ndarray:
        if len(self.table) < size:
            factors = np.full(max(size, CHUNK_BYTES + 1), self.base, np.uint64)
            factors[0] = 1
            self.table = np.cumprod(factors)
        return self.table


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_BASE_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``CHUNK_BYTES``.

    Yields the first row, the row after the last, their bytes and each row's offsets in them.
    NULL counts as empty. One long text is never cut, so a chunk can be as long as one text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and first byte of every word, and each text's offsets in these arrays."""
    if len(data) == 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = solid[:-1]
    before[cuts] = False
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = solid[1:]
    after[cuts[1:] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _POWERS.up_to(len(data))[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _INVERSES.up_to(len(data))[starts])
    return hashes, starts, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and each text's offsets in them.

    A shingle is five successive words; a text of one to four words has one shingle of them all,
    and a text without words has none.
    """
    words, _, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        grams = grams * _ORDER + padded[k:k + len(words)]
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    for size in range(1, SHINGLE_WORDS):
        first = bounds[:-1][counts == size]
        short = np.full(len(first), size, np.uint64)
        for k in range(size):
            short = short * _ORDER + words[first + k]
        grams[first] = short
    ends = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(sizes)), sizes)
    grams = mix(grams[np.arange(ends[-1]) - ends[text] + bounds[text]])
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(sizes)))])

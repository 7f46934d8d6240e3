"""Words and shingles of whole texts as 64-bit hashes, computed on Arrow batches with numpy.

A word is a run of characters other than space and the controls 0x09 to 0x0D; A to Z are
lower-cased. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20   # hashing takes some 40 times as much memory in every task

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_rng = np.random.default_rng(20_240_501)
_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)[_FOLD]
_CODES[_IS_SPACE] = 0
_BASE = 0x9E3779B97F4A7C13  # odd and 3 modulo 4, so that powers keep a long period
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MULTIPLIERS = _rng.integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= CHUNK_BYTES:  # tables for a very long text are not kept
            _powers[base] = table
    return table


def text_chunks(texts: pa.Array, most_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of at most ``most_bytes`` (a longer text is alone).

    Yields the first row's index, the run's UTF-8 bytes and the offsets of its texts in them.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        own = offsets[first:last + 1]
        yield first, data[own[0]:own[-1]], own - own[0]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and each text's range in the list of words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    after_gap = np.empty(len(data), bool)
    after_gap[0] = True
    np.logical_not(inside[:-1], out=after_gap[1:])
    after_gap[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & after_gap)
    before_gap = np.empty(len(data), bool)
    before_gap[-1] = True
    np.logical_not(inside[1:], out=before_gap[:-1])
    inner = offsets[1:-1]
    before_gap[inner[inner > 0] - 1] = True
    ends = np.flatnonzero(inside & before_gap) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and each text's range in that list."""
    starts, _, ranges = word_bounds(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), ranges
    terms = _CODES[data]
    terms *= _power_table(_BASE, len(data))[:len(data)]
    sums = np.add.reduceat(terms, starts)
    return mix(sums * _power_table(_BASE_INVERSE, len(data))[starts]), ranges


def shingle_sets(words: np.ndarray, ranges: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """Each text's set of ``size``-word shingles as sorted distinct hashes.

    A text with fewer words has its whole word sequence as its one shingle; one without words
    has none.
    """
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs += words[i:i + n] * _MULTIPLIERS[i]
    runs = mix(runs)
    sets = []
    for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = (words[a:b] * _MULTIPLIERS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets

"""Vectorised word and word-sequence hashes over Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Texts are hashed as UTF-8 bytes in
slices of a few megabytes, so memory doesn't grow with the batch; a null text
has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_LONG_WORD = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Keeps the first n bytes of a little-endian block of eight.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit numbers that depend only on ``seed``."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _MULTIPLIER + np.uint64(seed)) | np.uint64(1)


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
    cuts = [*np.flatnonzero(np.diff(block, prepend=-1)), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the offsets of each row's first word.

    ``offsets`` has one entry more than there are rows. ``lower`` folds A-Z only.
    """
    binary = pc.fill_null(texts, "").cast(pa.large_binary())
    ends = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    first, last = int(ends[0]), int(ends[-1])
    data = np.zeros(last - first + 16, np.uint8)
    data[: last - first] = np.frombuffer(binary.buffers()[2], np.uint8)[first:last] if last > first else 0
    rows = ends - first
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    inside[last - first :] = False
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < last - first)]
    opens[edges] |= inside[edges]  # a word never runs over from one text into the next
    closes[edges - 1] |= inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    length = end - start
    blocks = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    h = length.astype(np.uint64) * _MULTIPLIER
    left, todo = length.copy(), np.arange(len(start))
    for at in range(0, _LONG_WORD, 8):
        part = blocks[start[todo] + at] & _KEEP[np.minimum(left[todo] - at, 8)]
        h[todo] = mix(h[todo] ^ part) * _MULTIPLIER
        todo = todo[left[todo] > at + 8]
        if not len(todo):
            break
    for i in todo:
        h[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return h, np.searchsorted(start, rows)


def sequence_hashes(words: np.ndarray, offsets: np.ndarray, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` consecutive words within a row.

    Returns (hashes, index of each run's first word).
    """
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(words) - n + 1
    total = np.zeros(count, np.uint64)
    for k, m in enumerate(multipliers(n, seed)):
        total += words[k : k + count] * m
    fits = np.ones(len(words) + n, bool)
    for k in range(1, n):
        fits[offsets[offsets >= k] - k] = False
    at = np.flatnonzero(fits[:count])
    return mix(total[at]), at

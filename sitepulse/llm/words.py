"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A text is cut into words by the class of each byte. All separators are ASCII,
so cutting bytes and cutting characters give the same words. Words and runs of
words are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Temporary arrays take about fifty times as much.
CHUNK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE = mix(LOWER.astype(np.uint64) + np.uint64(1))

#: Everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, ASCII letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class Texts(NamedTuple):
    """Some consecutive rows of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words first[i]:first[i + 1] belong to text i; start and end are byte positions in the data."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def texts(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about `size` bytes; a null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(part: Texts, inside: np.ndarray) -> Words:
    """All words, being longest runs of bytes for which `inside` holds, with A-Z taken as a-z."""
    data, offsets = part.data, part.offsets
    n = len(data)
    word = np.zeros(n + 2, bool)
    word[1:-1] = inside[data]
    starts, ends = word[1:] & ~word[:-1], word[:-1] & ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    starts[edges], ends[edges] = word[edges + 1], word[edges]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, n), out=total[1:])
    key = mix((total[end] - total[start]) * _power(_INVERSE, n + 1)[start])
    return Words(np.searchsorted(start, offsets), start, end, key)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` words and where each text's begin; a shorter text is one run, an empty one none."""
    count = np.diff(words.first)
    n = np.maximum(count - length + 1, (count > 0).astype(count.dtype))
    first = np.concatenate([[0], np.cumsum(n)])
    key = np.concatenate([words.key, np.zeros(length, np.uint64)])
    run = key[: len(words.key)].copy()
    for i in range(1, length):
        run = run * _STEP + key[i : i + len(run)]
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    out = run[at]
    for i in np.flatnonzero((count > 0) & (count < length)):
        value = count[i : i + 1].astype(np.uint64)
        for k in words.key[words.first[i] : words.first[i + 1]]:
            value = mix(value * _STEP + k)
        out[first[i]] = value[0]
    return mix(out), first

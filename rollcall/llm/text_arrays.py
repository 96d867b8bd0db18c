"""Vectorised helpers for text inside tasks: bounded slices, ragged gathers, word and window hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # text handled at once inside a task; bounds memory, never the input
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near values give unrelated ones."""
    x = x ^ (x >> np.uint64(30))
    x = x * MIX_1
    x = x ^ (x >> np.uint64(27))
    x = x * MIX_2
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.Array], size: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, bool]]:
    """Cut text arrays into pieces of about `size` bytes (a longer text comes alone).

    Yields (piece, last): `last` marks the end of an input batch, whose rows must be answered together.
    """
    for column in batches:
        ends = np.cumsum([len(v) if (v := x.as_buffer()) is not None else 0 for x in column])
        start = 0
        while start < len(column) or not len(column):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right"))) if len(column) else 0
            yield column.slice(start, stop - start), stop >= len(column)
            start = stop
            if start >= len(column):
                break
        pa.default_memory_pool().release_unused()  # workers live on between tasks


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row (null: none) and the n + 1 offsets that bound them."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the runs [start, start + length), one run after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as texts need them."""

    def __init__(self, base: int = BASE):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            step = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, step, 2**64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, step, 2**64))])


_POWERS = Powers()


def prefix_hashes(raw: np.ndarray) -> np.ndarray:
    """n + 1 running sums from which `span_hashes` takes the hash of any run of bytes."""
    _POWERS.reach(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * _POWERS.up[:len(raw)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs [start, end); equal runs hash alike wherever they lie."""
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts] + (ends - starts).astype(np.uint64))


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all white-space separated words, and the number of words of each text."""
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = ~_SPACE[raw]
    before = np.zeros(len(raw) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[offsets] = False
    ends = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def folded(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[raw]

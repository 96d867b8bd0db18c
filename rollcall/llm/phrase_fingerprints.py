"""Fingerprints of texts by the phrases that a Lempel-Ziv compressor would put in its dictionary.

A text's UTF-8 bytes are parsed into phrases, each the longest phrase known so far plus one byte. Every
phrase is hashed into one of BINS bins, and a bin keeps the smallest hash that falls into it. The share
of equal bins estimates how many phrases two texts have in common, which tells, as joint compression
would, how much one text says about the other.

The dictionary of a very long text starts again whenever it holds MOST_PHRASES; the fingerprint covers
all phrases of all dictionaries, so texts are taken whole in bounded memory. Equal texts have equal
fingerprints. Null and empty texts have no phrases: they are like each other and unlike any other text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.llm.text_arrays import SLICE_BYTES, buffer_of, prefix_hashes, slices, span_hashes

BINS = 128
EMPTY = "f" * 8  # a bin without phrases
MOST_PHRASES = 1 << 19


def phrase_ends(text: bytes, most: int = MOST_PHRASES) -> list[int]:
    """Where the phrases of a text end. A phrase is a node of a tree; nodes are numbered in steps of 256, the letters."""
    tree: dict[int, int] = {}
    known, ends = tree.get, []
    node, new = 0, 256
    for at, letter in enumerate(text, 1):
        after = known(node + letter)
        if after is not None:
            node = after
            continue
        if new > 256 * most:
            tree.clear()
            new = 256
        else:
            tree[node + letter] = new
            new += 256
        node = 0
        ends.append(at)
    if node:
        ends.append(len(text))
    return ends


def least_hashes(raw: np.ndarray, offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bins of all texts in a row, from the ends of all their phrases; a block of phrases at a time."""
    bins = np.full((len(offsets) - 1) * BINS, 2**32 - 1, np.uint32)
    starts, at = np.r_[0, ends[:-1]], 0
    while at < len(ends):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        low, own = starts[at], np.searchsorted(offsets, starts[at:stop], "right") - 1
        value = span_hashes(prefix_hashes(raw[low:ends[stop - 1]]), starts[at:stop] - low, ends[at:stop] - low)
        into = own * BINS + (value % np.uint64(BINS)).astype(np.int64)
        np.minimum.at(bins, into, np.minimum(value >> np.uint64(32), 2**32 - 2).astype(np.uint32))
        at = stop
    return bins.reshape(-1, BINS)


def fingerprinted(texts: pa.Array) -> pa.Array:
    done: list[str] = []
    for piece, _ in slices(iter([texts])):
        raw, offsets = buffer_of(piece)
        bounds = offsets.tolist()
        ends = [np.array(phrase_ends(raw[a:b].tobytes()), np.int64) + a for a, b in zip(bounds, bounds[1:])]
        bins = least_hashes(raw, offsets, np.concatenate([np.zeros(0, np.int64), *ends]))
        done += [row.tobytes().hex() for row in bins.astype(">u4")]
    return pa.array(done, pa.string())


def alike(a: pa.Array, b: pa.Array) -> pa.Array:
    empty = np.frombuffer(EMPTY.encode(), np.uint64)[0]
    a, b = (buffer_of(side.fill_null(EMPTY * BINS))[0].view(np.uint64).reshape(-1, BINS) for side in (a, b))
    used = (a != empty) | (b != empty)
    same = ((a == b) & used).sum(1)
    return pa.array(np.where(used.any(1), same / np.maximum(used.sum(1), 1), 1.0))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text: BINS hashes of eight hexadecimal digits each."""
    return F.arrow_udf(fingerprinted, "string")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common phrases of two texts, 0 to 1, from their fingerprints; a null one counts as that of an empty text."""
    return F.arrow_udf(alike, "double")(a, b)

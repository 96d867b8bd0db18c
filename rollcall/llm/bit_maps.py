"""Bit maps of hashes: they tell tasks, in bounded memory, which of many rows may matter.

A bit set by chance lets a row pass that needn't; no row that matters is held back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 31  # 256 MB


def bit_map(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit for each hash, about 16 bits of room for each and MOST_BITS in all at most."""
    size = min(MOST_BITS, 1 << max(18, (16 * hashes.count()).bit_length()))
    bit = F.col(column).bitwiseAND(F.lit(size - 1)) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(size // 8, np.uint8)
    for row in parts.toLocalIterator():
        at = (row["part"] - 1) * 4096
        out[at:at + 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the (unsigned) hashes have their bit set."""
    place = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def share(hashes: DataFrame, column: str) -> Broadcast:
    return hashes.sparkSession.sparkContext.broadcast(bit_map(hashes, column))


def is_marked(shared: Broadcast, hashes: Column) -> Column:
    """Whether a hash has its bit set."""

    @F.arrow_udf("boolean")
    def test(column: pa.Array) -> pa.Array:
        return pa.array(marked(shared.value, column.to_numpy(zero_copy_only=False).view(np.uint64)))

    return test(hashes)


def only_marked(shared: Broadcast, hashes: Column) -> Column:
    """The values of an array of hashes that have their bit set."""

    @F.arrow_udf("array<bigint>")
    def keep(column: pa.Array) -> pa.Array:
        flat = column.flatten().to_numpy().view(np.uint64)
        kept = marked(shared.value, flat)
        ends = np.cumsum(np.r_[0, column.value_lengths().to_numpy(zero_copy_only=False)]).astype(np.int64)
        return pa.ListArray.from_arrays(np.r_[0, np.cumsum(kept)][ends].astype(np.int32), flat[kept].view(np.int64))

    return keep(hashes)

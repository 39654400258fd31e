"""Sets of keys as a table of bits, small enough for every task to have it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key, and the largest table of bits.
BITS_PER_KEY, LARGEST_BITS = 32, 1 << 27


class KeyBits:
    """A set of 64-bit hashes as bits; it may take others for its own."""

    def __init__(self, keys: DataFrame):
        """``keys``, which is read twice, has their ``key``."""
        size = max(1 << 16, 1 << int(keys.count() * BITS_PER_KEY).bit_length())
        self.mask = min(size, LARGEST_BITS) - 1
        bit = F.col("key").bitwiseAND(F.lit(self.mask))
        bits = keys.select(F.shiftright(bit, 5).alias("at"), F.expr("shiftleft(1L, cast(key & 31 as int))").alias("bit"))
        words = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.bits = np.zeros((self.mask + 1) >> 5, np.uint32)
        self.bits[words["at"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64(self.mask)
        return (self.bits[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0

"""A Bloom filter of bounded size, built by Spark and probed with NumPy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

_BITS_PER_KEY = 64
_MAX_BITS = 1 << 28

# Keys are already well-mixed hashes, so three bit ranges serve as the three hash functions.
_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at 32 MB. It has no false negatives, but false positives increase beyond 4 million keys."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame, expected_count: int) -> "BloomFilter":
        """Build a filter from a single column of 64-bit hashes with about ``expected_count`` distinct values."""
        num_bits = min(_BITS_PER_KEY << expected_count.bit_length(), _MAX_BITS)
        positions = [
            shiftrightunsigned(keys_df.columns[0], shift).bitwiseAND(num_bits - 1)
            for shift in _SHIFTS
        ]
        by_word = keys_df.select(explode(array(*positions)).alias("place")).groupBy(
            shiftright("place", 6).alias("cell")
        )
        words = by_word.agg(
            expr("bit_or(shiftleft(1L, CAST(place & 63 AS int)))").alias("bits")
        ).toArrow()
        bits = np.zeros(num_bits // 64, "<i8")
        bits[words["cell"].to_numpy()] = words["bits"].to_numpy()
        return cls(bits.view(np.uint8))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that the filter might contain."""
        candidates = np.flatnonzero(self._is_set(hashes >> _SHIFTS[0]))
        for shift in _SHIFTS[1:]:
            candidates = candidates[self._is_set(hashes[candidates] >> shift)]
        return candidates

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        byte_values = self.bits[(hashes >> 3).view(np.int64) & (len(self.bits) - 1)]
        return ((byte_values >> (hashes.astype(np.uint8) & 7)) & 1).view(bool)

"""A size-bounded Bloom filter for dropping non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

_MAX_WORDS = 1 << 21
_SHIFTS = 32, 38, 44, 50


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter: each hash sets four bits of one 64-bit word. Overfilling only adds false positives."""

    words: np.ndarray

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed 64-bit hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bits = (
                self.words[hashes & len(self.words) - 1] >> (hashes >> shift & 63) & 1
            )
            matches = np.flatnonzero(bits.astype(bool))
            hashes = hashes[matches]
            indices = indices[matches]
        return indices


def broadcast_bloom_filter(hashes: DataFrame, count: int) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 16 MB from a single-column DataFrame of up to ``count`` hashes."""
    n_words = min(1 << (4 * count).bit_length(), _MAX_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _SHIFTS
    )
    word_index = col("hash").bitwiseAND(n_words - 1).alias("word")
    nonzero_words = (
        hashes.toDF("hash")
        .groupBy(word_index)
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(BloomFilter(words))

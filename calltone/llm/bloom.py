"""A size-capped Bloom filter for dropping non-matching hashes before a join.

All bits for a hash are in one word, so a lookup is one memory read. There are no false negatives. Past
the cap the false positive rate rises, which slows the join but never changes its result.
"""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

# One 64-bit word per hash, up to 16 MB. With ten million hashes, the false positive rate is about 1.5%.
MAX_WORDS = 2**21

# The lowest bits of a hash select the word, and six bits at each of these offsets select a bit in it.
# The highest bits are unused, because they are identical across the smallest hashes of a set.
_HASH_SHIFTS = (24, 30, 36)


def build_filter(table: DataFrame, hash_col: str) -> np.ndarray:
    """Build a Bloom filter's word array from a materialized table's column of 64-bit hashes."""
    words = np.zeros(min(MAX_WORDS, 2 ** table.count().bit_length()), np.int64)
    bit_masks = [
        expr(f"shiftleft(1L, int(shiftright(`{hash_col}`, {shift}) & 63))")
        for shift in _HASH_SHIFTS
    ]
    nonzero_words = (
        table.groupBy(col(hash_col).bitwiseAND(len(words) - 1).alias("word"))
        .agg(
            bit_or(reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)).alias(
                "bits"
            )
        )
        .toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each signed hash for membership. False means it is definitely not in the filter."""
    bit_masks = reduce(
        operator.or_, (1 << (hashes >> shift & 63) for shift in _HASH_SHIFTS)
    )
    return words[hashes & (len(words) - 1)] & bit_masks == bit_masks

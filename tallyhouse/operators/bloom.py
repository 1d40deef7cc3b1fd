"""A DataFrame-based Bloom filter for key sets that are too large to broadcast.

All bits for a key are stored in one 64-bit word, so building the filter takes a single `bit_or`
aggregation and probing a row takes a single map-side lookup.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from tallyhouse.sources.scratch import stage

# Six bits per key and four keys per word give a false positive rate of about 1 in 200.
_BITS_PER_KEY, _KEYS_PER_WORD = 6, 4
# Caps the broadcast at 32 MB (words plus their indexes), regardless of the key count. Above
# eight million keys the false positive rate rises, but there are never false negatives.
MAX_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame, count: int) -> "BloomFilter":
        """Build a filter sized for about `count` keys, treating each whole row as a key."""
        size = min(count // _KEYS_PER_WORD + 1, MAX_WORDS)
        word_index, bitmask = _place(keys_df.columns, size)
        words = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        return cls(stage(words, "bloom-filter"), size)

    def sift(self, rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        word_index, bitmask = _place(key, self.size)
        joined = rows.join(broadcast(self.words), word_index == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return tuple(
            joined.filter(cond).drop("_word", "_bits")
            for cond in (may_match, ~may_match)
        )


def _place(key: Sequence[str], size: int) -> tuple[Column, Column]:
    """Return a key's word index (from the high hash bits) and bitmask (from the low hash bits)."""
    hash_sql = f"xxhash64({', '.join(key)})"
    bits = (
        f"shiftleft(1L, int(({hash_sql} >>> {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return expr(f"({hash_sql} >>> {6 * _BITS_PER_KEY}) % {size}"), expr(
        " | ".join(bits)
    )

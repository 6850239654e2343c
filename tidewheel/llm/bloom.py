"""A blocked Bloom filter that is built and probed using only DataFrame operations."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tidewheel.session import MAX_BROADCAST_BYTES

# A block is one cache line of 64-bit words. A key sets one bit in each word of one block.
WORDS_PER_BLOCK = 8
# Size of one block in a broadcast table, including its block id and row overhead.
_BLOCK_BYTES = 8 * (WORDS_PER_BLOCK + 4)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as a DataFrame with one row per non-empty block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        *,
        bits_per_key: int = 16,
        n_rows: int | None = None,
    ) -> BlockedBloomFilter:
        """Build a filter on ``key``. At 16 bits per key, the false positive rate is about 0.1%.

        The filter size is capped at the session's broadcast limit. Exceeding its capacity only
        increases the false positive rate.

        Args:
            n_rows: the row count of ``df``, if already known.
        """
        n_rows = df.count() if n_rows is None else n_rows
        target_blocks = math.ceil(n_rows * bits_per_key / (64 * WORDS_PER_BLOCK))
        n_blocks = max(
            min(
                target_blocks, MAX_BROADCAST_BYTES.get(df.sparkSession) // _BLOCK_BYTES
            ),
            1,
        )
        words = (
            bit_or(_mask(key, word)).alias(f"_word{word}")
            for word in range(WORDS_PER_BLOCK)
        )
        return cls(
            df.groupBy(_block(key, n_blocks).alias("_block")).agg(*words), n_blocks
        )

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key passes the filter, including false positives, without a shuffle."""
        condition = _block(key, self.n_blocks) == col("_block")
        for word in range(WORDS_PER_BLOCK):
            condition &= col(f"_word{word}").bitwiseAND(_mask(key, word)) != 0
        return df.join(broadcast(self.blocks), condition, "left_semi")


def _block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _mask(key: str, word: int) -> Column:
    """Return the key's single-bit mask for a word, selected by six bits of a second hash."""
    bit = shiftrightunsigned(xxhash64(key, lit(1)), 6 * word).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("bigint"), bit.cast("int"))

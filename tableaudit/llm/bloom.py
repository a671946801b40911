"""A DataFrame-backed blocked Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).

Each key hashes to one block of eight 64-bit words (a cache line) and to one bit in each word. Building the filter
therefore takes one aggregation, and testing membership takes one broadcast join.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 16
# Caps the broadcast bit array at 64 MiB. The false positive rate rises beyond about 33 million keys.
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with ``block_count`` blocks. Only the non-empty ones are stored in ``blocks``."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str, bits_per_key: float = BITS_PER_KEY) -> Self:
        """Build a filter from the values of the ``key`` column."""
        block_count = min(
            MAX_BLOCKS, max(1, ceil(df.count() * bits_per_key / (64 * WORDS_PER_BLOCK)))
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in _bit_positions(df[key])
        )
        words = (F.bit_or(mask).alias(f"word{i}") for i, mask in enumerate(masks))
        return cls(
            df.groupBy(_block_index(df[key], block_count).alias("block")).agg(*words),
            block_count,
        )

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return all rows whose key may be in the filter, including false positives."""
        return df.join(F.broadcast(self.blocks), self._passes(df[key]), "left_semi")

    def certain_misses(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows excluded by ``possible_hits``, whose keys are definitely not in the filter."""
        return df.join(F.broadcast(self.blocks), self._passes(df[key]), "left_anti")

    def _passes(self, key: Column) -> Column:
        bit_checks = [
            F.getbit(self.blocks[f"word{i}"], pos) == 1
            for i, pos in enumerate(_bit_positions(key))
        ]
        return reduce(
            operator.and_,
            bit_checks,
            _block_index(key, self.block_count) == self.blocks["block"],
        )


def _block_index(key: Column, block_count: int) -> Column:
    return F.pmod(F.hash(key), F.lit(block_count))


def _bit_positions(key: Column) -> list[Column]:
    return [
        F.shiftrightunsigned(F.xxhash64(key), 6 * i).bitwiseAND(63).cast("int")
        for i in range(WORDS_PER_BLOCK)
    ]

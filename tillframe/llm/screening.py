"""Bloom filter pre-filtering to reduce the shuffle when joining with a table that is too large to broadcast.

The filter over that table's key hashes is stored as a DataFrame of 64-bit blocks. The block count is fixed up front, so
the filter can be broadcast regardless of the number of keys. Only built-in Spark functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillframe.operators.joins import fits_broadcast, lookup
from tillframe.sources.scratch import stage

# Number of bits set per key, and the maximum size of one block when broadcast.
BITS_PER_KEY = 4
BLOCK_BYTES = 64
# With more keys per block, the false positive rate would exceed 50%.
MAX_KEYS_PER_BLOCK = 28


class BloomFilter:
    """A blocked Bloom filter of at most `broadcast_bytes`.

    `key_hash` must be a long expression that resolves against both `members_df` and the DataFrames being filtered.
    """

    def __init__(
        self,
        members_df: DataFrame,
        key_hash: Column,
        n_members: int,
        broadcast_bytes: int,
    ):
        one = lit(1).cast("long")
        bit_positions = [
            shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            for i in range(BITS_PER_KEY)
        ]
        bitmask = reduce(
            lambda a, b: a.bitwiseOR(b),
            [call_function("shiftleft", one, position) for position in bit_positions],
        )
        block_index = pmod(
            key_hash, lit(max(1, min(n_members, broadcast_bytes // BLOCK_BYTES)))
        )
        blocks_df = members_df.groupBy(block_index.alias("_cell")).agg(
            bit_or(bitmask).alias("_bits")
        )
        self._cells = broadcast(stage(blocks_df, "screen"))
        self._present = (col("_cell") == block_index) & (
            col("_bits").bitwiseAND(bitmask) == bitmask
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose hash may be in the filter, including false positives."""
        return df.join(self._cells, self._present, "left_semi")

    def cleared(self, df: DataFrame) -> DataFrame:
        """Return the rows whose hash is definitely not in the filter (the complement of `suspects`)."""
        return df.join(self._cells, self._present, "left_anti")


def anti_join_keys(
    df: DataFrame, keys: DataFrame, broadcast_bytes: int = 128 << 20
) -> DataFrame:
    """Return the rows of the wide `df` whose `key` is not in the materialized table `keys`.

    A small key table is broadcast. For a larger one, a `BloomFilter` is broadcast and only candidate matches are
    shuffled. All rows are shuffled only if the keys would saturate a filter of `broadcast_bytes`. All three strategies
    return the same result.
    """
    keys = keys.select("key")
    if (
        fits_broadcast(keys)
        or (n_keys := keys.count()) * BLOCK_BYTES > MAX_KEYS_PER_BLOCK * broadcast_bytes
    ):
        return lookup(df, {"key": keys}, "left_anti")
    bloom_filter = BloomFilter(keys, xxhash64("key"), n_keys, broadcast_bytes)
    candidates_df = stage(bloom_filter.suspects(df), "suspects")
    return bloom_filter.cleared(df).unionByName(
        lookup(candidates_df, {"key": keys}, "left_anti")
    )

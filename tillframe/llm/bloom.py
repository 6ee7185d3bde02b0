"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

A key with count c is inserted once for each *level* from 1 to 1 + floor(log2 c). A lookup probes successive levels
until the first miss. The level is never underestimated, and is overestimated by one for about 1% of keys.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from tillframe.llm.batches import sizes_to_bounds, mix_hashes

BITS_PER_INSERTION = 12
# All bits of an insertion are set in the same 64-bit cell, so a probe needs only one memory access.
BITS_SET_PER_KEY = 5
MAX_LEVEL = 63
# Insert and probe keys in chunks of this size so that intermediate arrays fit in the CPU cache.
KEYS_PER_CHUNK = 1 << 15


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition unsigned keys into shards, so that sorted keys are also sorted by shard ID."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(KEYS_PER_CHUNK, len(values), KEYS_PER_CHUNK))


def _hash_to_cells_and_bits(
    keys: np.ndarray, level: int, n_cells: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix_hashes(keys + np.uint64(level))
    bitmasks = np.zeros_like(hashes)
    for _ in range(BITS_SET_PER_KEY):
        bitmasks |= np.uint64(1) << (hashes & 63)
        hashes >>= 6
    return (hashes * n_cells >> (64 - 6 * BITS_SET_PER_KEY)).view(np.int64), bitmasks


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a shard from distinct keys, sized by the number of insertions to keep the false positive rate constant."""
    chunk_levels = [np.frexp(chunk)[1] for chunk in _split_into_chunks(counts)]
    cells = np.zeros(
        sum(map(np.sum, chunk_levels)) * BITS_PER_INSERTION // 64 + 1, np.uint64
    )
    for chunk, levels in zip(_split_into_chunks(keys), chunk_levels, strict=True):
        for level in range(1, levels.max(initial=0) + 1):
            np.bitwise_or.at(
                cells, *_hash_to_cells_and_bits(chunk, level, np.uint64(len(cells)))
            )
            chunk, levels = chunk[levels > level], levels[levels > level]
    return cells.tobytes()


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's minimum and maximum count. Level zero maps to zero."""
    min_counts = 2.0 ** np.arange(-1, MAX_LEVEL)
    return np.sqrt(min_counts * (2 * min_counts - 1))[levels]


class LogFrequencyFilter(NamedTuple):
    """A sharded log-frequency Bloom filter, stored as the concatenated cells of all shards and the shard offsets."""

    cells: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_shards(
        cls, shards: Mapping[int, bytes], n_shards: int
    ) -> "LogFrequencyFilter":
        """Assemble a filter from serialized shards, treating missing shards as empty."""
        buffers = [shards.get(shard_id) or bytes(8) for shard_id in range(n_shards)]
        return cls(
            np.frombuffer(b"".join(buffers), np.uint64),
            sizes_to_bounds([len(buf) // 8 for buf in buffers]),
        )

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, which is its number of consecutive successful probes."""
        return np.concatenate(
            [self._probe(chunk) for chunk in _split_into_chunks(keys)]
        )

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.int8)
        shard_sizes = np.diff(self.bounds).view(np.uint64)
        active_indices = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            shard_ids = get_shard_ids(keys, len(shard_sizes))
            cell_indices, bitmasks = _hash_to_cells_and_bits(
                keys, level, shard_sizes[shard_ids]
            )
            hit_indices = np.flatnonzero(
                self.cells[self.bounds[shard_ids] + cell_indices] & bitmasks == bitmasks
            )
            if not len(hit_indices):
                break
            keys = keys[hit_indices]
            active_indices = active_indices[hit_indices]
            levels[active_indices] = level
        return levels

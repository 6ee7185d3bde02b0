"""Exact Hamming-distance search over 64-bit fingerprints, using tiled pairwise comparison.

Two filters prune comparisons without losing matches. Fingerprints within a given radius differ in at most that many bit
blocks, so only those sharing a *bucket* are compared. Their population counts, or *weights*, also differ by at most the
radius, so tiles whose weights are further apart are skipped.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tillframe.operators.joins import lookup
from tillframe.sources.scratch import stage

# Approximate number of fingerprints per tile, the unit of shuffling.
TILE_SIZE = 4096
# Number of fingerprints compared against a tile in one vectorised operation. Also the maximum mean bucket size.
STRIP_SIZE = 256
# Number of edges a task buffers before reducing them to spanning edges.
EDGE_BUFFER_SIZE = 500_000


def build_bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    Larger inputs get more and wider masks to keep the mean bucket size small.
    """
    if not 0 <= radius <= 8:
        raise ValueError("the radius must be between 0 and 8 bits")
    for n_blocks in count(radius + 1):
        blocks = [
            sum(1 << bit for bit in range(offset, 64, n_blocks))
            for offset in range(n_blocks)
        ]
        masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
        if n_fingerprints <= STRIP_SIZE << min(mask.bit_count() for mask in masks):
            return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Build one tile per small bucket. Skewed buckets are split by weight, then hash-partitioned into `parts`."""
    fingerprint = col("fingerprint")
    masks = build_bucket_masks(fingerprints.count(), radius)
    buckets = array(
        *[xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks]
    )
    bucketed = fingerprints.withColumn("weight", bit_count(fingerprint)).withColumn(
        "bucket", explode(buckets)
    )
    sizes = bucketed.groupBy("bucket", "weight").count().groupBy("bucket")
    skewed_buckets = sizes.agg(
        F.sum("count").alias("size"), ceil(F.max("count") / tile_size).alias("parts")
    )
    skewed_buckets = stage(
        skewed_buckets.where(col("size") > tile_size).drop("size"), "crowded_buckets"
    )
    is_split = col("parts").isNotNull()
    tiles = lookup(bucketed, {"bucket": skewed_buckets}, "left").groupBy(
        "bucket",
        "parts",
        when(is_split, col("weight")).alias("weight"),
        pmod(xxhash64(fingerprint), col("parts")).alias("part"),
    )
    return tiles.agg(collect_list(fingerprint).alias("members")).where(
        is_split | (size("members") > 1)
    )


def _build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Pair each tile with itself and with the later tiles in its bucket whose weight is within the radius."""
    weight, part = col("weight"), col("part")
    split_tiles = tiles.where(col("parts").isNotNull())
    left = (
        split_tiles.withColumn(
            "other_weight", explode(sequence(weight, weight + radius))
        )
        .withColumn(
            "other_part", explode(sequence(lit(0).cast("long"), col("parts") - 1))
        )
        .where((col("other_weight") > weight) | (col("other_part") > part))
    )
    right = split_tiles.select("bucket", weight, part, "members").toDF(
        "bucket", "other_weight", "other_part", "others"
    )
    cross_tile_pairs = left.join(
        right, ["bucket", "other_weight", "other_part"]
    ).select("members", "others")
    return tiles.select("members", col("members").alias("others")).union(
        cross_tile_pairs
    )


def _find_near_pairs(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs within `radius`, comparing each weight-sorted strip only against candidates of similar weight."""
    left_tile = left_tile[np.bitwise_count(left_tile).argsort()]
    right_weights = np.bitwise_count(right_tile)
    for start in range(0, len(left_tile), STRIP_SIZE):
        strip = left_tile[start : start + STRIP_SIZE]
        min_weight = int(strip[0]).bit_count()
        max_weight = int(strip[-1]).bit_count()
        candidates = right_tile[
            (right_weights >= min_weight - radius)
            & (right_weights <= max_weight + radius)
        ]
        distances = np.bitwise_count(strip[:, None] ^ candidates)
        rows, columns = ((distances > 0) & (distances <= radius)).nonzero()
        if len(rows):
            yield np.stack([strip[rows], candidates[columns]])


def _reduce_to_spanning_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each fingerprint to the smallest fingerprint in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    nodes = nodes.view(np.int64)
    return pa.record_batch({"a": nodes, "b": nodes[root]}).filter(nodes != nodes[root])


def build_similarity_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `radius`.

    The input must be materialised and have distinct `fingerprint` values. Each task reduces its pairs to spanning
    trees, so a dense cluster is never written out as all of its pairs.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, n_buffered = [], 0
        for batch in batches:
            for tiles in zip(batch["members"], batch["others"], strict=True):
                for pairs in _find_near_pairs(
                    *(tile.values.to_numpy().view(np.uint64) for tile in tiles), radius
                ):
                    edge_buffer.append(pairs)
                    n_buffered += pairs.shape[1]
                    if n_buffered >= EDGE_BUFFER_SIZE:
                        yield _reduce_to_spanning_edges(np.hstack(edge_buffer))
                        edge_buffer, n_buffered = [], 0
        if edge_buffer:
            yield _reduce_to_spanning_edges(np.hstack(edge_buffer))

    tiles = stage(_build_tiles(fingerprints, radius, tile_size), "tiles")
    return _build_tile_pairs(tiles, radius).mapInArrow(compare_tiles, "a long, b long")

"""Exact co-occurrence counts for frequent item pairs, without expanding large baskets into all their pairs.

Three optimisations reduce the work without affecting the result.

- Support pruning. An item in fewer than `min_baskets` baskets cannot be in a frequent pair and is filtered out.
- Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item's `min_baskets - 1` largest baskets are
  deferred, that is, excluded from pair generation. Two items that share `min_baskets` baskets still co-occur in the
  smallest of them, and their deferred baskets are then counted with a lookup. A single oversized basket is the largest
  for all its items, so it generates no pairs.
- Blocking. The rest of each basket is split into blocks of about `block_size` items, which are compared pairwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillframe.operators.joins import lookup
from tillframe.operators.totals import sum_by
from tillframe.session import get_shuffle_partitions
from tillframe.sources.scratch import stage, temporary_staging

PAIR_COLUMNS = ["item_a", "item_b"]


def _basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Return the `size` of every basket with at least two items."""
    return (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(col("size") > 1)
    )


def _select_deferred_baskets(large_baskets: DataFrame, max_deferred: int) -> DataFrame:
    """Collect up to `max_deferred` of each item's largest baskets into `held`, using the same ordering for all items."""
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    largest = large_baskets.withColumn("place", size_rank).where(
        col("place") <= max_deferred
    )
    return largest.groupBy("item").agg(collect_list("basket").alias("held"))


def _count_pairs_in_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count item pairs by comparing blocks pairwise. A basket of up to `block_size` items is a single block.

    Each item is replicated to every tile (i, j) that includes its block, so one basket is distributed across all tasks.
    """
    n_blocks = ceil(col("size") / block_size)
    replicated = basket_items.withColumn(
        "own", pmod(xxhash64("item"), n_blocks)
    ).withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    tile_key = [
        "basket",
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
    ]
    tiles = (
        replicated.select(*tile_key, "own", "item")
        .repartition(
            get_shuffle_partitions(basket_items.sparkSession), "basket", "low", "high"
        )
        .groupBy("basket", "low", "high")
        .agg(
            collect_list(when(col("own") == col("low"), col("item"))).alias(
                "low_items"
            ),
            collect_list(when(col("own") == col("high"), col("item"))).alias(
                "high_items"
            ),
        )
    )
    return (
        tiles.withColumn("x", explode("low_items"))
        .withColumn("y", explode("high_items"))
        .where((col("low") < col("high")) | (col("x") < col("y")))
        .groupBy(least("x", "y").alias("item_a"), greatest("x", "y").alias("item_b"))
        .agg(count("*").alias("basket_count"))
    )


def _find_deferred_cooccurrences(
    candidates: DataFrame, deferred: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and basket that contains both items but was deferred for at least one."""
    pairs = lookup(
        candidates.select(*PAIR_COLUMNS),
        {
            "item_a": deferred.toDF("item_a", "held_a"),
            "item_b": deferred.toDF("item_b", "held_b"),
        },
    )
    other_item = when(array_contains("held_a", col("basket")), col("item_b")).otherwise(
        col("item_a")
    )
    probes = pairs.withColumn(
        "basket", explode(array_union("held_a", "held_b"))
    ).withColumn("item", other_item)
    matches = lookup(probes, {("basket", "item"): large_baskets}, "left_semi")
    return matches.select(*PAIR_COLUMNS, lit(1).alias("basket_count"))


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = 32
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that share at least `min_baskets` baskets, with their `basket_count`.

    `basket_items` must contain distinct, non-null rows of `basket` and `item`. It is read more than once, so stage it
    if it is expensive to compute.
    """
    if min_baskets < 1:
        raise ValueError(f"min_baskets must be at least 1, got {min_baskets}")
    with temporary_staging(basket_items.sparkSession, "pair_counting") as stage_temp:
        frequent_items = (
            basket_items.groupBy("item")
            .count()
            .where(col("count") >= min_baskets)
            .select("item")
        )
        with_sizes = stage_temp(
            lookup(
                basket_items,
                {"item": frequent_items, "basket": _basket_sizes(basket_items)},
            )
        )
        small_baskets = with_sizes.where(col("size") <= block_size)
        large_baskets = with_sizes.where(col("size") > block_size)

        deferred = stage_temp(_select_deferred_baskets(large_baskets, min_baskets - 1))
        is_deferred = coalesce(array_contains("held", col("basket")), lit(False))
        remaining = stage_temp(
            lookup(large_baskets, {"item": deferred}, "left")
            .where(~is_deferred)
            .select("basket", "item")
        )
        remaining_with_sizes = lookup(remaining, {"basket": _basket_sizes(remaining)})

        candidates = stage_temp(
            _count_pairs_in_blocks(
                small_baskets.unionByName(remaining_with_sizes), block_size
            )
        )
        partial_counts = candidates.unionByName(
            _find_deferred_cooccurrences(candidates, deferred, large_baskets)
        )
        frequent_pairs = sum_by(partial_counts, PAIR_COLUMNS, "basket_count").where(
            col("basket_count") >= min_baskets
        )
        return stage(frequent_pairs, "frequent_pairs")

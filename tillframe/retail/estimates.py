"""Approximate aggregations using fixed-size sketches.

Each task builds sketches over its own partition, so only the sketches are shuffled. They are merged in two levels to
avoid sending every partial sketch to a single task.
"""

from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    grouping_id,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    year,
)

from tillframe.operators.joins import lookup
from tillframe.retail.tables import RetailTables, list_price
from tillframe.sources.specs import CATEGORIES

# A theta sketch keeps the 2^14 smallest hashes: exact up to that cardinality, with a 0.8% standard error above it.
# Row order and duplicate rows do not affect it.
SKETCH_BITS = 14

# A KLL sketch of this size typically has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4000
GAP_QUANTILES = {
    "gap_p05": 0.05,
    "gap_p25": 0.25,
    "gap_p50": 0.5,
    "gap_p75": 0.75,
    "gap_p95": 0.95,
}

# Indexed by the grouping id of a cube over category and year.
CUBE_LEVELS = ("category_year", "category", "year", "total")

MERGE_GROUPS = 512


def _group_for_partial_merge(lines: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by `keys` and a salt derived from the partition id, for the first merge level."""
    return lines.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        *keys, "merge_group"
    )


def buyers_by_category(tables: RetailTables) -> DataFrame:
    """Count lines and estimate distinct buyers and orders per category and year. Subtotals union the sketches."""
    partial_sketches = _group_for_partial_merge(
        tables.lines_with_product(), "category", year("order_date").alias("order_year")
    ).agg(
        count("*").alias("lines"),
        theta_sketch_agg("cust_id", SKETCH_BITS).alias("buyers"),
        theta_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
    )
    cube_estimates = partial_sketches.cube("category", "order_year").agg(
        lit(list(CUBE_LEVELS))[grouping_id().cast("int")].alias("level"),
        F.sum("lines").alias("line_count"),
        theta_sketch_estimate(theta_union_agg("buyers", SKETCH_BITS)).alias(
            "buyer_estimate"
        ),
        theta_sketch_estimate(theta_union_agg("orders", SKETCH_BITS)).alias(
            "order_estimate"
        ),
    )
    return cube_estimates.select(
        "level",
        "category",
        "order_year",
        "line_count",
        "buyer_estimate",
        "order_estimate",
    )


def category_overlap(
    tables: RetailTables, categories: tuple[str, ...] = CATEGORIES
) -> DataFrame:
    """For each non-empty subset of `categories`, estimate how many customers bought from every category in it."""
    sketch_columns = {
        category: f"buyers_{index}" for index, category in enumerate(sorted(categories))
    }
    lines = lookup(
        tables.order_lines,
        {"prod_id": tables.products.where(col("category").isin(*categories))},
    )
    partial_sketches = _group_for_partial_merge(lines).agg(
        *[
            theta_sketch_agg(
                when(col("category") == category, col("cust_id")), SKETCH_BITS
            ).alias(name)
            for category, name in sketch_columns.items()
        ]
    )
    sketches = partial_sketches.agg(
        *[
            theta_union_agg(name, SKETCH_BITS).alias(name)
            for name in sketch_columns.values()
        ]
    )

    def estimate_overlap(subset: tuple[str, ...]) -> Column:
        intersection = reduce(
            theta_intersection, [col(sketch_columns[category]) for category in subset]
        )
        estimate = theta_sketch_estimate(intersection).alias("buyer_estimate")
        return struct(lit("+".join(subset)).alias("categories"), estimate)

    subsets = [
        subset
        for size in range(1, len(categories) + 1)
        for subset in combinations(sketch_columns, size)
    ]
    return sketches.select(inline(array(*map(estimate_overlap, subsets))))


def price_gap_quantiles(tables: RetailTables) -> DataFrame:
    """Estimate quantiles of amount charged minus list price per manager, without interpolating between values."""
    gap = (col("line_sales") - list_price()).cast("double").alias("gap")
    gaps = tables.lines_with_product_and_customer().select("region_id", gap)
    partial_sketches = _group_for_partial_merge(gaps, "region_id").agg(
        count("gap").alias("gaps"),
        kll_sketch_agg_double("gap", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    territory_sketches = (
        partial_sketches.where(col("gaps") > 0)
        .groupBy("region_id")
        .agg(
            F.sum("gaps").alias("gap_count"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = [
        kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
        for name, probability in GAP_QUANTILES.items()
    ]
    return tables.with_manager(territory_sketches).select(
        "region_id", "gap_count", *quantiles
    )


def find_heavy_hitter_products(
    lines: DataFrame, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Return every product id on at least `share` of the lines and none below `share - error`, with estimated counts.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the line count. It is sized for half of
    `error`, with the threshold midway between the two bounds, so both hold for overestimates and underestimates.
    """
    if not 0 < error < share:
        raise ValueError(f"error must lie between 0 and share, got {error} and {share}")
    threshold = share - error / 2
    num_counters = lit(ceil(3.5 / (error / 2)))
    max_candidates = lit(ceil(1 / (share - error)))
    partial_sketches = _group_for_partial_merge(
        lines.where(col("prod_id").isNotNull())
    ).agg(
        call_function("approx_top_k_accumulate", col("prod_id"), num_counters).alias(
            "sketch"
        ),
        count("*").alias("lines"),
    )
    # Group by a constant because a global aggregation fails in tasks that have no sketch to merge.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("lines").alias("total_lines"),
    )
    top_items = inline(
        call_function("approx_top_k_estimate", col("sketch"), max_candidates)
    )
    candidates = merged_sketch.select(
        top_items.alias("prod_id", "line_estimate"), "total_lines"
    )
    return candidates.where(col("line_estimate") >= col("total_lines") * threshold)

"""Market basket analysis. A basket is one order ID, regardless of customer, and needs no matching order header."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    size,
    sort_array,
)

from tillframe.operators.cooccurrence import find_frequent_pairs
from tillframe.operators.joins import lookup
from tillframe.retail.tables import RetailTables
from tillframe.session import get_shuffle_partitions
from tillframe.sources.scratch import stage


def _get_basket_items(tables: RetailTables, item_column: str) -> DataFrame:
    """Return the distinct values of a product column in each order, as `basket` and `item`."""
    lines_df = lookup(
        tables.order_lines.dropna(subset="order_id"),
        {"prod_id": tables.products.dropna(subset=item_column)},
    )
    basket_items_df = lines_df.select(
        col("order_id").alias("basket"), col(item_column).alias("item")
    )
    return stage(basket_items_df.distinct(), "basket_members")


def product_pair_affinity(tables: RetailTables, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders. `lift` is observed over expected count."""
    basket_items_df = _get_basket_items(tables, "prod_id")
    total_baskets = basket_items_df.agg(count_distinct("basket")).scalar()
    product_counts_df = basket_items_df.groupBy(col("item").alias("prod_id")).count()
    products_df = stage(
        product_counts_df.join(
            tables.products.select("prod_id", "category"), "prod_id"
        ),
        "product_baskets",
    )
    pairs_df = lookup(
        find_frequent_pairs(basket_items_df, min_baskets).toDF(
            "prod_a", "prod_b", "basket_count"
        ),
        {
            f"prod_{side}": products_df.toDF(
                f"prod_{side}", f"baskets_{side}", f"category_{side}"
            )
            for side in "ab"
        },
    )
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return pairs_df.select(
        "prod_a",
        "prod_b",
        "basket_count",
        (col("basket_count").cast("double") * total_baskets / lift_denominator).alias(
            "lift"
        ),
        coalesce(col("category_a") != col("category_b"), lit(False)).alias(
            "cross_category"
        ),
    )


def frequent_subcategory_sets(
    tables: RetailTables, min_support: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Return subcategory itemsets of any size that occur in at least `min_baskets` orders and meet `min_support`."""
    basket_items_df = _get_basket_items(tables, "subcategory")
    total_baskets = basket_items_df.select("basket").distinct().count()
    min_count = max(min_baskets, ceil(Fraction(str(min_support)) * total_baskets))

    # Drop infrequent subcategories first to bound the array size, even for an order that contains every product.
    frequent_items_df = (
        basket_items_df.groupBy("item")
        .count()
        .where(col("count") >= min_count)
        .select("item")
    )
    filtered_items_df = lookup(
        basket_items_df, {"item": stage(frequent_items_df, "frequent_items")}
    )
    baskets_df = stage(
        filtered_items_df.groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .drop("basket"),
        "baskets",
    )
    # Subtract 0.5 so that floating-point error cannot push FPGrowth's internal threshold above `min_count`.
    adjusted_support = min(1.0, (min_count - 0.5) / max(baskets_df.count(), 1))
    itemsets_df = (
        FPGrowth(
            minSupport=adjusted_support,
            numPartitions=get_shuffle_partitions(baskets_df.sparkSession),
        )
        .fit(baskets_df)
        .freqItemsets
    )
    return itemsets_df.where(col("freq") >= min_count).select(
        array_join(sort_array("items"), "|").alias("subcategories"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        (col("freq") / total_baskets).alias("support"),
    )

"""Recommend products that each customer hasn't bought yet.

Customers tend to buy repeatedly from a few subcategories, and favour the popular products within each. A
recommendation's score is therefore the customer's smoothed share of purchases in the product's subcategory, times the
product's share of the purchases in that subcategory.

Customers are not scored against the whole catalogue. Products are ranked by popularity within groups (the `shelf`
column): one per subcategory and one global group. If a customer has bought n products in a group, its k best unpurchased
products are among the first n + k, and the customer's overall top k are among those candidates. The cost is linear in
the number of purchases, and the top k is exact.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from tillframe.functions.dates import is_before_year
from tillframe.functions.ordering import ascending
from tillframe.operators.expansion import repeat_rows
from tillframe.operators.joins import lookup
from tillframe.operators.ranking import with_ranks
from tillframe.retail.tables import RetailTables
from tillframe.sources.scratch import stage

DEFAULT_RECOMMENDATION_YEAR = 2013

# Smoothing prior: pseudo-purchases added to each customer, following the overall subcategory distribution.
PRIOR_PURCHASES = 5.0

# Few customers need candidates beyond this rank in a group. It only affects the join strategy.
SHELF_FRONT = 1_000
# Approximate maximum number of candidates per task, used to choose the partition count for merging them.
CANDIDATES_PER_TASK = 500_000


def _explode_product_groups() -> Column:
    """Explode a product into two rows: its subcategory group and the global group. A null subcategory is its own group."""
    subcategory_group = struct(lit(False).alias("everything"), col("subcategory"))
    global_group = struct(
        lit(True).alias("everything"), lit(None).cast("string").alias("subcategory")
    )
    return explode(array(subcategory_group, global_group)).alias("shelf")


def get_purchases_before(tables: RetailTables, year: int) -> DataFrame:
    """Return the distinct pairs of known customer and known product ordered before `year`, with the subcategory."""
    lines = tables.order_lines.where(is_before_year("order_date", year))
    matched_lines = lookup(
        lines,
        {"prod_id": tables.products, "cust_id": tables.customers.select("cust_id")},
    )
    return matched_lines.select("cust_id", "prod_id", "subcategory").distinct()


def _rank_products_in_groups(purchases: DataFrame) -> DataFrame:
    """Return each product's `position` in its groups by descending buyer count, and its `share` of their purchases."""
    products = purchases.groupBy("prod_id", "subcategory").agg(
        count("*").alias("buyers")
    )
    popularity = struct((-col("buyers")).alias("fewer_buyers"), "prod_id").alias(
        "popularity"
    )
    group_products = stage(
        products.select(_explode_product_groups(), "prod_id", "buyers", popularity),
        "shelved_products",
    )
    group_totals = group_products.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_purchases")
    )
    total_purchases = (
        group_products.where("shelf.everything").agg(F.sum("buyers")).scalar()
    )
    return (
        with_ranks(group_products, ascending("popularity"), {"position": ["shelf"]})
        .join(group_totals, "shelf")
        .select(
            "shelf",
            "position",
            "prod_id",
            (col("buyers") / col("shelf_purchases")).alias("share"),
            (col("buyers") / total_purchases).alias("overall_share"),
        )
    )


def _generate_candidates(
    search_depths: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Return the top `depth` products for each customer and group in `search_depths`.

    The top-ranked products stay small enough to broadcast as the groups grow, so most rows avoid a sort-merge join.
    """

    def expand_and_join(depths: DataFrame, products: DataFrame) -> DataFrame:
        return lookup(
            repeat_rows(depths, "depth", "position"), {("shelf", "position"): products}
        )

    top_products = stage(
        ranked_products.where(col("position") <= SHELF_FRONT), "shelf_fronts"
    )
    is_shallow = col("depth") <= SHELF_FRONT
    return expand_and_join(search_depths.where(is_shallow), top_products).unionByName(
        expand_and_join(search_depths.where(~is_shallow), ranked_products)
    )


def _estimate_merge_partitions(search_depths: DataFrame) -> int:
    """Size partitions by row count. AQE uses compressed bytes, and would give one task millions of candidates."""
    n_candidates = search_depths.agg(F.sum("depth")).first()[0] or 0
    return max(
        search_depths.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_candidates / CANDIDATES_PER_TASK),
    )


def recommend(purchases: DataFrame, top_k: int = 5) -> DataFrame:
    """Return up to `top_k` highest-scoring unpurchased products per customer. `purchases` is read more than once."""
    counts = (
        purchases.select("cust_id", _explode_product_groups())
        .groupBy("cust_id", "shelf")
        .agg(count("*").alias("owned"))
    )
    search_depths = stage(
        counts.withColumn("depth", col("owned") + top_k), "shelf_reach"
    )
    candidates = _generate_candidates(
        search_depths, stage(_rank_products_in_groups(purchases), "shelf_positions")
    )

    # A candidate from the global group is scored as if the customer had bought nothing from its subcategory.
    affinity = when(col("shelf.everything"), 0.0).otherwise(col("owned") * col("share"))
    scored = (
        candidates.select(
            "cust_id",
            "prod_id",
            (affinity + PRIOR_PURCHASES * col("overall_share")).alias("score"),
        )
        .repartition(_estimate_merge_partitions(search_depths), "cust_id", "prod_id")
        .groupBy("cust_id", "prod_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["cust_id", "prod_id"], "left_anti")
    )
    offer_rank = row_number().over(
        Window.partitionBy("cust_id").orderBy(desc("score"), "prod_id")
    )
    return scored.select("cust_id", offer_rank.alias("offer_rank"), "prod_id").where(
        col("offer_rank") <= top_k
    )


def cross_sell_recommendations(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_RECOMMENDATION_YEAR
) -> DataFrame:
    """Recommend five products to each customer, based on the purchases before `year`."""
    return recommend(
        stage(
            get_purchases_before(RetailTables.read(spark, data_dir), year), "purchases"
        )
    )

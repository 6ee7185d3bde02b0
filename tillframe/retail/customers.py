"""Customer sales rankings and category analysis. Reports by name aggregate all accounts with the same name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from tillframe.functions.arithmetic import Number, decimal_lit, percent
from tillframe.functions.ordering import descending
from tillframe.operators.components import connected_components
from tillframe.operators.joins import lookup
from tillframe.operators.ranking import top_k_with_ties, with_ranks
from tillframe.operators.totals import sum_by
from tillframe.retail.tables import RetailTables, sum_sales_by
from tillframe.sources.scratch import stage
from tillframe.sources.specs import CATEGORIES


def category_totals(tables: RetailTables) -> DataFrame:
    """Return `total_sales` per customer name and category. `known_product` is null for unmatched products.

    Pass the result to a report as `totals` to avoid rescanning the order lines.
    """
    products = tables.products.select(
        "prod_id", "category", lit(True).alias("known_product")
    )
    lines = lookup(tables.order_lines, {"prod_id": products}, "left")
    account_totals = sum_by(
        lines, ["cust_id", "known_product", "category"], "line_sales"
    )
    return (
        account_totals.join(tables.customers, "cust_id")
        .groupBy("cust_name", "known_product", "category")
        .agg(F.sum("line_sales").alias("total_sales"))
    )


def top_customers(
    tables: RetailTables, k: int = 10, *, totals: DataFrame | None = None
) -> DataFrame:
    """Return the top `k` customer names by sales, including ties. Returned orders count toward sales.

    Accepts precomputed `category_totals` as `totals`.
    """
    if totals is None:
        totals = sum_sales_by(tables.order_lines, "cust_id").join(
            tables.customers, "cust_id"
        )
    return top_k_with_ties(
        sum_by(totals, ["cust_name"], "total_sales"), descending("total_sales"), k
    ).drop("rank")


def customer_sales_rank(tables: RetailTables) -> DataFrame:
    """Rank each account with purchases by sales, both overall and within its territory."""
    totals = sum_sales_by(tables.order_lines, "cust_id").join(
        tables.customers.select("cust_id", "region_id"), "cust_id"
    )
    accounts = stage(
        totals.select("cust_id", "region_id", "total_sales"), "customer_sales"
    )
    return with_ranks(
        accounts,
        descending("total_sales"),
        {"sales_rank": [], "region_rank": ["region_id"]},
    )


def all_category_buyers(
    tables: RetailTables,
    categories: int = len(CATEGORIES),
    *,
    totals: DataFrame | None = None
) -> DataFrame:
    """Return one row with the percentage of buyers, by name, who bought from exactly `categories` distinct categories.

    Accepts precomputed `category_totals` as `totals`.
    """
    if totals is None:
        purchases = (
            tables.lines_with_product()
            .select("cust_id", "category")
            .distinct()
            .join(tables.customers, "cust_id")
        )
    else:
        purchases = totals.where("known_product")
    category_counts = purchases.groupBy("cust_name").agg(
        count_distinct("category").alias("categories")
    )
    return category_counts.agg(
        percent(count_if(col("categories") == categories), count("*")).alias(
            "all_categories_pct"
        )
    )


def low_share_categories(
    tables: RetailTables, max_pct: Number = 10, *, totals: DataFrame | None = None
) -> DataFrame:
    """Return the categories that account for less than `max_pct` percent of a customer name's sales.

    Lines with unmatched products have no category but still count toward the denominator.
    Accepts precomputed `category_totals` as `totals`.
    """
    if totals is None:
        totals = category_totals(tables)
    name_sales = F.sum("category_sales").over(Window.partitionBy("cust_name"))
    return (
        totals.where(col("cust_name").isNotNull())
        .withColumnRenamed("total_sales", "category_sales")
        .withColumn("name_sales", name_sales)
        .where("known_product")
        .withColumn("category_pct", percent("category_sales", "name_sales"))
        .select("cust_name", "category", "category_sales", "category_pct")
        .where(col("category_pct") < decimal_lit(max_pct))
        .orderBy("cust_name", asc_nulls_last("category"))
    )


def _build_shared_order_edges(tables: RetailTables) -> DataFrame:
    """Link each customer on a shared order to the order's minimum `cust_id`: one edge per customer, not per pair."""
    order_buyers = stage(
        tables.order_lines.select("order_id", "cust_id").dropna().distinct(),
        "order_buyers",
    )
    # Shared orders are rare, so filter to them before joining the customers table.
    shared_orders = order_buyers.groupBy("order_id").count().where(col("count") > 1)
    matched_buyers = lookup(
        order_buyers,
        {"order_id": shared_orders, "cust_id": tables.customers.select("cust_id")},
        "left_semi",
    )
    shared_order_buyers = stage(matched_buyers, "order_sharers")
    min_buyer_ids = shared_order_buyers.groupBy("order_id").agg(
        F.min("cust_id").alias("first_buyer")
    )
    return lookup(shared_order_buyers, {"order_id": min_buyer_ids}).select(
        "cust_id", "first_buyer"
    )


def linked_customer_groups(tables: RetailTables) -> DataFrame:
    """Assign each account to a buying group: its connected component in the graph of shared orders."""
    components = connected_components(
        _build_shared_order_edges(tables)
    ).withColumnRenamed("node", "cust_id")
    accounts = (
        tables.customers.select("cust_id")
        .join(components, "cust_id", "left")
        .join(sum_sales_by(tables.order_lines, "cust_id"), "cust_id", "left")
        .withColumn("component", coalesce("component", "cust_id"))
    )
    members = stage(accounts, "group_members")
    groups = members.groupBy("component").agg(
        F.min("cust_id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("total_sales").alias("group_sales"),
    )
    return lookup(members, {"component": groups}).select(
        "cust_id", "group_id", "group_size", "group_sales"
    )

"""Reconciliation of amounts charged against list prices.

Sums and means ignore nulls in each measure independently, so a line with no list price still counts as charged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, when

from tillframe.functions.arithmetic import (
    Number,
    decimal_lit,
    percent_change,
    ratio,
    sum_if,
)
from tillframe.operators.totals import sum_by
from tillframe.retail.tables import (
    RetailTables,
    discounted_units,
    list_price,
    sum_sales_by,
)

PRICE_TOTAL_COLUMNS = ("charged", "charged_lines", "listed", "listed_lines")


def price_total_aggregates() -> list[Column]:
    """Return additive sums and counts for the mean charged and list prices, over lines joined to products."""
    aggregates = (
        F.sum("line_sales"),
        count("line_sales"),
        F.sum(list_price()),
        count(list_price()),
    )
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, PRICE_TOTAL_COLUMNS)
    ]


def list_price_aggregates() -> list[Column]:
    """Return the per-product aggregates that, combined with the unit price, give the total list price."""
    is_complete = discounted_units().isNotNull() & col("ship_cost").isNotNull()
    return [
        sum_if(is_complete, discounted_units()).alias("units"),
        sum_if(is_complete, "ship_cost").alias("shipping"),
    ]


def price_gap_total(
    tables: RetailTables, *, totals: DataFrame | None = None
) -> DataFrame:
    """Return one row with the total amount charged minus the total list price.

    List price is linear in unit price, so lines are pre-aggregated by product before the join.
    Accepts precomputed `products.product_totals` as `totals`.
    """
    if totals is None:
        totals = sum_sales_by(
            tables.order_lines, "prod_id", *list_price_aggregates()
        ).join(tables.products, "prod_id")
    list_total = col("unit_price") * col("units") + col("shipping")
    return totals.agg((F.sum("total_sales") - F.sum(list_total)).alias("total_diff"))


def price_gap_by_region(tables: RetailTables) -> DataFrame:
    """Return the mean amount charged and mean list price per region and manager name, most undercharged first."""
    account_totals = (
        tables.lines_with_product()
        .groupBy("cust_id")
        .agg(*price_total_aggregates())
        .join(tables.customers, "cust_id")
    )
    territory_totals = tables.with_manager(
        sum_by(account_totals, ["region_id"], *PRICE_TOTAL_COLUMNS)
    )
    # Cross-multiply the sums and counts so the percentage uses exact values instead of rounded means.
    gap_pct = percent_change(
        col("listed") * col("charged_lines"), col("charged") * col("listed_lines")
    )
    means = sum_by(
        territory_totals, ["region", "manager"], *PRICE_TOTAL_COLUMNS
    ).select(
        "region",
        "manager",
        ratio("charged", "charged_lines", 2).alias("avg_actual"),
        ratio("listed", "listed_lines", 2).alias("avg_list"),
        gap_pct.alias("avg_diff_pct"),
    )
    return means.orderBy(asc_nulls_last("avg_diff_pct"))


def line_price_exceptions(tables: RetailTables, tolerance: Number = 0.1) -> DataFrame:
    """Return lines that deviate from list price by more than the relative `tolerance`, or lack either amount."""
    gap = col("price_gap")
    within_tolerance = coalesce(
        F.abs(gap) <= F.abs("list_price") * decimal_lit(tolerance), lit(False)
    )
    reason = (
        when(col("list_price").isNull(), "no_list_price")
        .when(col("line_sales").isNull(), "no_amount")
        .when(gap > 0, "overcharged")
        .otherwise("undercharged")
    )
    return (
        tables.lines_with_product("left")
        .select(
            "order_id",
            "cust_id",
            "prod_id",
            "line_sales",
            list_price().alias("list_price"),
        )
        .withColumn("price_gap", col("line_sales") - col("list_price"))
        .where(~within_tolerance)
        .withColumn("reason", reason)
    )

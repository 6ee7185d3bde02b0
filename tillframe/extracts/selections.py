"""Queries that filter rows or aggregated groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillframe.functions.arithmetic import precise_mean, cast_decimals_to_double
from tillframe.functions.dates import in_years
from tillframe.operators.totals import sum_by
from tillframe.retail.tables import sum_sales_by
from tillframe.sources.parquet import read_table
from tillframe.sources.specs import COFFEE_FACTS, ORDER_HEADERS, ORDER_LINES, PRODUCTS


def unplanned_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coffee sales that made a loss against a non-negative profit budget, excluding credits."""
    facts = read_table(spark, data_dir, COFFEE_FACTS)
    losses = facts.where(
        (col("act_sales") > 0) & (col("act_profit") < 0) & (col("bud_profit") >= 0)
    )
    return cast_decimals_to_double(
        losses.select(
            "area_id",
            "product_id",
            "sale_date",
            "act_sales",
            "act_profit",
            "bud_profit",
        )
    )


def orders_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with a non-null status."""
    return read_table(spark, data_dir, ORDER_HEADERS).where(col("status").isNotNull())


def urgent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with critical or high priority, with their ship mode."""
    lines = read_table(spark, data_dir, ORDER_LINES).where(
        col("priority").isin("Critical", "High")
    )
    return lines.select(*ORDER_LINES.primary_key, "priority", "ship_mode")


def orders_mentioning_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose status contains 'Returned', including padded and partial matches the return reports skip."""
    return read_table(spark, data_dir, ORDER_HEADERS).where(
        col("status").like("%Returned%")
    )


def products_with_model_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose name contains a model code (an uppercase letter followed by digits)."""
    products = read_table(spark, data_dir, PRODUCTS)
    return products.where(col("prod_name").rlike("[A-Z][0-9]+")).select(
        "prod_id", "prod_name"
    )


def loss_making_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area ids whose all-time profit is negative."""
    areas = sum_by(
        read_table(spark, data_dir, COFFEE_FACTS),
        ["area_id"],
        "act_sales",
        "act_profit",
    )
    return cast_decimals_to_double(areas.where(col("act_profit") < 0))


def above_average_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product ids whose total sales exceed the mean across products with sales."""
    products = sum_sales_by(
        read_table(spark, data_dir, ORDER_LINES).where(col("prod_id").isNotNull()),
        "prod_id",
    )
    return cast_decimals_to_double(
        products.where(
            col("total_sales") > products.agg(precise_mean("total_sales")).scalar()
        )
    )


def repeat_purchases(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (2012, 2013)
) -> DataFrame:
    """Return the (customer, product) pairs that occur in both years, using null-safe equality on the ids."""
    lines = read_table(spark, data_dir, ORDER_LINES)
    base_pairs, later_pairs = (
        lines.where(in_years("order_date", year)).select("cust_id", "prod_id")
        for year in years
    )
    # Deduplicate first to avoid skew: Spark would only do so after the join, sending all rows of a hot key to one task.
    return base_pairs.distinct().intersect(later_pairs.distinct())

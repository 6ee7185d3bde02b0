"""Sorting, ranking and top-N queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillframe.coffee.tables import CoffeeTables, filter_known_areas
from tillframe.functions.arithmetic import cast_decimals_to_double
from tillframe.functions.ordering import ascending, descending
from tillframe.operators.ranking import (
    rank_within,
    sort_rows,
    top_k_with_ties,
    top_n,
    with_ranks,
)
from tillframe.operators.totals import sum_by
from tillframe.retail.tables import sum_sales_by
from tillframe.sources.parquet import read_table
from tillframe.sources.specs import ORDER_LINES, PRODUCTS


def price_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products within each category by unit price ascending."""
    products = read_table(spark, data_dir, PRODUCTS).select(
        "prod_id", "category", "unit_price"
    )
    return cast_decimals_to_double(
        with_ranks(products, ascending("unit_price"), {"price_rank": ["category"]})
    )


def line_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all order lines globally by sales amount descending, nulls first."""
    lines = read_table(spark, data_dir, ORDER_LINES).select(
        *ORDER_LINES.primary_key, "line_sales"
    )
    return cast_decimals_to_double(
        with_ranks(lines, descending("line_sales"), {"sales_rank": []})
    )


def product_rank_in_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coffee product names within each market by all-time sales."""
    totals = CoffeeTables.read(spark, data_dir).state_product_totals("act_sales")
    rank = rank_within(["market"], descending("act_sales")).cast("long")
    return cast_decimals_to_double(
        sum_by(totals, ["market", "prod_name"], "act_sales").withColumn(
            "market_rank", rank
        )
    )


def lines_by_date_and_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all order lines by order date ascending (nulls last), then by sales amount descending."""
    lines = read_table(spark, data_dir, ORDER_LINES).select(
        "order_date", "line_sales", *ORDER_LINES.primary_key
    )
    return cast_decimals_to_double(
        sort_rows(lines, ascending("order_date"), descending("line_sales"))
    )


def largest_orders(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top `n` orders by total sales, breaking ties by lowest order id."""
    lines = read_table(spark, data_dir, ORDER_LINES).where(col("order_id").isNotNull())
    sort_key = descending("total_sales", nulls_first=False)
    return cast_decimals_to_double(
        top_n(sum_sales_by(lines, "order_id"), sort_key, n, ["order_id"])
    )


def top_areas_per_state(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top `n` areas per state by all-time sales, including ties."""
    areas = filter_known_areas(
        CoffeeTables.read(spark, data_dir).area_summary()
    ).select("state_name", "area_id", "act_sales")
    sort_key = descending("act_sales", nulls_first=False)
    return cast_decimals_to_double(
        top_k_with_ties(areas, sort_key, n, ["state_name"], rank="state_rank")
    )

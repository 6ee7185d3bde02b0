"""Queries that combine multiple tables, or one table at two aggregation levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc

from tillframe.coffee.tables import CoffeeTables
from tillframe.functions.arithmetic import ratio, cast_decimals_to_double
from tillframe.functions.dates import in_years
from tillframe.operators.joins import semi_join, lookup
from tillframe.operators.totals import sum_by
from tillframe.retail.tables import RetailTables, sum_sales_by
from tillframe.sources.parquet import read_table
from tillframe.sources.scratch import stage
from tillframe.sources.specs import COFFEE_FACTS, ORDER_LINES


def lines_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to their order headers to add the order status."""
    tables = RetailTables.read(spark, data_dir)
    lines = lookup(tables.order_lines, {"order_id": tables.order_headers})
    return cast_decimals_to_double(
        lines.select(*ORDER_LINES.primary_key, "line_sales", "status")
    )


def sales_by_market_and_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum coffee sales and profit by market and product line."""
    totals = CoffeeTables.read(spark, data_dir).state_product_totals(
        "act_sales", "act_profit"
    )
    return cast_decimals_to_double(
        sum_by(totals, ["market", "prod_line"], "act_sales", "act_profit")
    )


def months_of_loss_making_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly profit for the areas whose all-time profit is negative."""
    month = trunc("sale_date", "month").alias("sale_month")
    monthly_profit = stage(
        sum_by(
            read_table(spark, data_dir, COFFEE_FACTS), ["area_id", month], "act_profit"
        ),
        "area_months",
    )
    unprofitable_areas = sum_by(monthly_profit, ["area_id"], "act_profit").where(
        col("act_profit") < 0
    )
    return cast_decimals_to_double(
        semi_join(monthly_profit, unprofitable_areas, ["area_id"])
    )


def customers_spending_more(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (2012, 2013)
) -> DataFrame:
    """Return the customer ids with purchases in both years and higher spend in the later year."""
    lines = read_table(spark, data_dir, ORDER_LINES)
    base_sales, later_sales = (
        sum_sales_by(
            lines.where(in_years("order_date", year)), "cust_id"
        ).withColumnRenamed("total_sales", col_name)
        for year, col_name in zip(years, ("sales_y0", "sales_y1"))
    )
    return cast_decimals_to_double(
        base_sales.join(later_sales, "cust_id").where(col("sales_y1") > col("sales_y0"))
    )


def sales_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with total sales, the order header count and average sales per order."""
    tables = RetailTables.read(spark, data_dir)
    totals = tables.order_lines.agg(
        F.sum("line_sales").alias("total_sales")
    ).withColumn("order_count", tables.order_headers.agg(count("*")).scalar())
    return cast_decimals_to_double(
        totals.withColumn("sales_per_order", ratio("total_sales", "order_count", 2))
    )

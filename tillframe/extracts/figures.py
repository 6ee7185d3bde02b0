"""Derived metrics per order line, fact row or area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from tillframe.coffee.tables import COMPARED_YEARS, CoffeeTables, Years, compare_years
from tillframe.functions.arithmetic import percent, ratio, cast_decimals_to_double
from tillframe.retail.tables import RetailTables, list_price
from tillframe.sources.parquet import read_table
from tillframe.sources.specs import COFFEE_FACTS, ORDER_LINES


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each order line's sales amount into goods and shipping."""
    amounts = read_table(spark, data_dir, ORDER_LINES).select(
        *ORDER_LINES.primary_key,
        (col("line_sales") - col("ship_cost")).alias("goods_amount"),
        col("ship_cost").alias("shipping_amount"),
    )
    return cast_decimals_to_double(amounts)


def lines_shipped_in_later_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines shipped in a later year than they were ordered, which affect the year-end close."""
    lines = read_table(spark, data_dir, ORDER_LINES).select(
        *ORDER_LINES.primary_key,
        year("order_date").alias("order_year"),
        year("ship_date").alias("ship_year"),
    )
    return lines.where(col("ship_year") > col("order_year"))


def fact_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales in whole currency units and margin per coffee fact row, both rounded half away from zero."""
    facts = read_table(spark, data_dir, COFFEE_FACTS).select(
        "area_id",
        "product_id",
        "sale_date",
        F.round("act_sales").alias("whole_sales"),
        percent("act_profit", "act_sales").alias("margin_pct"),
    )
    return cast_decimals_to_double(facts)


def area_profit_change(
    spark: SparkSession, data_dir: str, years: Years = COMPARED_YEARS
) -> DataFrame:
    """Compute profit change per area id as a percentage of absolute base-year profit, so a smaller loss is positive."""
    facts = CoffeeTables.read(spark, data_dir).in_years(*years).facts
    change_pct = percent(col("profit_y1") - col("profit_y0"), F.abs("profit_y0"))
    profit = compare_years(facts, ["area_id"], "act_profit", years, "profit")
    return cast_decimals_to_double(profit.withColumn("change_pct", change_pct))


def line_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the list price and the amount charged per unit for each order line with a known product."""
    lines = RetailTables.read(spark, data_dir).lines_with_product()
    per_unit = ratio("line_sales", "qty", 2).alias("charged_per_unit")
    return cast_decimals_to_double(
        lines.select(
            *ORDER_LINES.primary_key, list_price().alias("list_price"), per_unit
        )
    )

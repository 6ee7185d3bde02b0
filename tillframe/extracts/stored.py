"""Queries that read, create, save and drop tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillframe.coffee.tables import CoffeeTables, filter_known_areas
from tillframe.functions.arithmetic import precise_mean, cast_decimals_to_double
from tillframe.retail.tables import sum_sales_by
from tillframe.sources import catalog
from tillframe.sources.parquet import read_table
from tillframe.sources.scratch import resolve_output_dir, stage
from tillframe.sources.specs import ORDER_LINES


def all_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order lines with their declared schema."""
    return read_table(spark, data_dir, ORDER_LINES)


def declared_order_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Create a catalog table for SQL users, insert the order lines, and return it."""
    table = table or catalog.generate_table_name(ORDER_LINES.name)
    catalog.create_table(
        spark, table, ORDER_LINES, resolve_output_dir(spark, output_dir, "catalog")
    )
    return catalog.insert_into(read_table(spark, data_dir, ORDER_LINES), table)


def saved_area_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Save every area's all-time sales and profit as a catalog table, and return it."""
    totals = filter_known_areas(CoffeeTables.read(spark, data_dir).area_summary())
    return catalog.create_table_as(
        cast_decimals_to_double(
            totals.select("area_id", "state_name", "act_sales", "act_profit")
        ),
        table or catalog.generate_table_name("area_totals"),
        resolve_output_dir(spark, output_dir, "catalog"),
    )


def above_average_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with above-average sales. Order totals are read twice, so they use a temporary table."""
    lines = read_table(spark, data_dir, ORDER_LINES).where(col("order_id").isNotNull())
    with catalog.temporary_table(
        sum_sales_by(lines, "order_id"), "order_totals"
    ) as orders:
        mean_sales = orders.agg(precise_mean("total_sales")).scalar()
        return cast_decimals_to_double(
            stage(orders.where(col("total_sales") > mean_sales), "above_average_orders")
        )

"""Entry points that run the streaming jobs on a data directory. Each processes all available data and returns a result.

Rerunning a job with the same `output_dir` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tillframe.coffee.tables import CoffeeTables
from tillframe.functions.arithmetic import cast_decimals_to_double
from tillframe.retail.tables import RetailTables
from tillframe.sources.scratch import resolve_output_dir
from tillframe.sources.specs import (
    COFFEE_FACTS,
    ORDER_LINE_FEED,
    ORDER_LINES,
    ORDER_STATUS_FEED,
)
from tillframe.streaming import orders, totals
from tillframe.streaming.runtime import replay


def stream_state_month_budget(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each state's monthly actuals against budget from the stream of coffee postings."""
    output_dir = resolve_output_dir(spark, output_dir, "state_month_budget")
    postings = replay(spark, data_dir, COFFEE_FACTS, output_dir)
    totals.start_state_month_budget(
        postings, CoffeeTables.read(spark, data_dir), output_dir
    ).awaitTermination()
    return totals.read_report(spark, output_dir)


def stream_top_growth_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each market's top three products by profit growth from the stream of coffee postings."""
    output_dir = resolve_output_dir(spark, output_dir, "top_growth_products")
    postings = replay(spark, data_dir, COFFEE_FACTS, output_dir)
    totals.start_top_growth_products(
        postings, CoffeeTables.read(spark, data_dir), output_dir
    ).awaitTermination()
    return totals.read_report(spark, output_dir)


def stream_price_gap_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each manager's mean charged and list price over sliding four-week windows from the order line stream."""
    output_dir = resolve_output_dir(spark, output_dir, "price_gap_windows")
    lines = replay(spark, data_dir, ORDER_LINES, output_dir)
    totals.start_price_gap_windows(
        lines, RetailTables.read(spark, data_dir), output_dir
    ).awaitTermination()
    return totals.read_report(spark, output_dir)


def stream_order_line_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the order line CDC stream and return the latest valid version of each line."""
    output_dir = resolve_output_dir(spark, output_dir, "order_line_intake")
    feed = replay(spark, data_dir, ORDER_LINE_FEED, output_dir)
    orders.start_order_line_intake(
        feed, RetailTables.read(spark, data_dir), output_dir
    ).awaitTermination()
    lines = orders.get_current_lines_table(spark, output_dir).read()
    return lines.select(
        *ORDER_LINES.primary_key,
        "record_id",
        "order_date",
        "qty",
        "line_sales",
        "version_count"
    )


def stream_returned_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the sales value of each returned order from the streams of status changes and order lines."""
    output_dir = resolve_output_dir(spark, output_dir, "returned_sales")
    statuses, lines = (
        replay(spark, data_dir, spec, output_dir)
        for spec in (ORDER_STATUS_FEED, ORDER_LINES)
    )
    orders.start_returned_sales(statuses, lines, output_dir).awaitTermination()
    return cast_decimals_to_double(orders.read_returned_orders(spark, output_dir))

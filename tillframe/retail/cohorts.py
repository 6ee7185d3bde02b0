"""Customer cohort analysis by month of first purchase."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    months_between,
    sequence,
    trunc,
)

from tillframe.functions.arithmetic import null_to_zero
from tillframe.retail.tables import RetailTables
from tillframe.sources.scratch import stage


def _months_since_cohort(month: Column | str) -> Column:
    return months_between(month, "cohort_month").cast("int")


def cohort_retention(tables: RetailTables) -> DataFrame:
    """Return active customers, retention and cumulative sales per cohort and month, up to the last month with a sale.

    Only order lines with an order date and a known customer are included. They are pre-aggregated by customer and
    month to avoid skew from high-volume customers. Months without purchases are zero-filled.
    """
    dated_lines_df = tables.order_lines.where(col("order_date").isNotNull())
    customer_months_df = (
        dated_lines_df.groupBy("cust_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("line_sales").alias("sales"))
        .join(tables.customers, "cust_id", "left_semi")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("cust_id")))
    )
    aggregations = [count("*").alias("customers"), F.sum("sales").alias("sales")]
    activity_df = stage(
        customer_months_df.groupBy("cohort_month", "month").agg(*aggregations),
        "cohort_months",
    )

    last_month = activity_df.agg(F.max("month")).scalar()
    cohorts_df = activity_df.where(col("month") == col("cohort_month")).withColumn(
        "last", last_month
    )
    month_offsets = explode(sequence(lit(0), _months_since_cohort("last"))).alias(
        "month_offset"
    )
    calendar_df = cohorts_df.select(
        "cohort_month", month_offsets, col("customers").alias("cohort_size")
    )
    monthly_df = calendar_df.join(
        activity_df.withColumn("month_offset", _months_since_cohort("month")),
        calendar_df.columns[:2],
        "left",
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return monthly_df.select(
        *calendar_df.columns,
        null_to_zero("customers").alias("active_customers"),
        (null_to_zero("customers") / col("cohort_size")).alias("retention"),
        null_to_zero("sales").alias("total_sales"),
        null_to_zero(F.sum("sales").over(cumulative_window)).alias("cumulative_sales"),
    )

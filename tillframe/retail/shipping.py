"""Shipping lead times and costs for order lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, try_divide, when, year

from tillframe.functions.arithmetic import null_to_zero, sum_if

GROUP_KEYS = ("order_year", "ship_mode", "priority")


def shipping_performance(lines: DataFrame) -> DataFrame:
    """Return line counts, lead times in days and mean shipping cost per order year, ship mode and priority.

    A lead time is valid if both dates are present and the ship date is not before the order date. Lines are
    pre-aggregated by lead time, so exact percentiles come from a small histogram regardless of group size.
    """
    days, n_lines = col("days"), col("lines")
    histogram = lines.groupBy(
        year("order_date").alias("order_year"),
        *GROUP_KEYS[1:],
        datediff("ship_date", "order_date").alias("days")
    ).agg(
        count("*").alias("lines"),
        count("ship_date").alias("shipped"),
        F.sum("ship_cost").alias("cost"),
        count("ship_cost").alias("costed"),
    )
    window = Window.partitionBy(*GROUP_KEYS)
    valid_count = sum_if(days >= 0, n_lines)
    cumulative_histogram = histogram.withColumns(
        {
            "waits": valid_count.over(window),
            "waits_so_far": valid_count.over(window.orderBy(days)),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("waits_so_far") >= percent * col("waits"), days))

    return cumulative_histogram.groupBy(*GROUP_KEYS).agg(
        F.sum(n_lines).alias("line_count"),
        F.sum(n_lines - col("shipped")).alias("unshipped_lines"),
        null_to_zero(sum_if(days < 0, n_lines)).alias("misdated_lines"),
        (sum_if(days >= 0, days * n_lines) / valid_count).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        try_divide(F.sum("cost").cast("double"), F.sum("costed")).alias(
            "avg_ship_cost"
        ),
    )

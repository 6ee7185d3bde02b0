"""Areas measured against their peers: the other areas of their state, or all areas.

The functions take a `summary` from `CoffeeTables.area_summary`, which fixes the base year and the later year.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillframe.coffee.tables import filter_known_areas
from tillframe.functions.arithmetic import Number, decimal_lit, precise_mean
from tillframe.operators.joins import lookup
from tillframe.operators.outliers import trimmed_mean


def state_avg_area_sales(summary: DataFrame) -> DataFrame:
    """Each state's mean sales per area in the later year. Areas without sales in that year don't count."""
    active = filter_known_areas(summary).where(col("rows_y1") > 0)
    return active.groupBy("state_name").agg(precise_mean("sales_y1").alias("state_avg"))


def areas_above_state_avg(
    summary: DataFrame,
    state_averages: DataFrame,
    sales: str = "act_sales",
    factor: Number = 1.1,
) -> DataFrame:
    """The areas whose sales exceed `factor` times their state's mean.

    By default all-time sales meet the mean of one year. Pass `sales="sales_y1"` to compare like with like. Store
    `state_averages` first: once their size is known they are broadcast, and the areas needn't be shuffled by state.
    """
    # A mean such as 100/11 is cut off after 18 places. Rounding brings 1.1 times that back to exactly 10.
    threshold = F.round(col("state_avg") * decimal_lit(factor), 16)
    return (
        lookup(filter_known_areas(summary), {"state_name": state_averages})
        .where(col(sales) > threshold)
        .select(
            "area_id",
            "state_name",
            F.round("state_avg", 2).alias("state_avg"),
            col(sales).alias("area_sales"),
        )
        .orderBy("state_name", "area_id")
    )


def _filter_areas_by_mean_profit(
    summary: DataFrame, beyond: Callable[[Column, Column], Column]
) -> DataFrame:
    """The means cover every area id in the facts, unknown ones and null too, though only known areas are returned."""
    means = summary.agg(
        struct(
            precise_mean("profit_y0").alias("y0"), precise_mean("profit_y1").alias("y1")
        )
    ).scalar()
    in_both_years = beyond(col("profit_y0"), means["y0"]) & beyond(
        col("profit_y1"), means["y1"]
    )
    return (
        filter_known_areas(summary).where(in_both_years).select("area_id", "state_name")
    )


def persistently_weak_areas(summary: DataFrame) -> DataFrame:
    """The areas whose profit was below the mean area profit in both years."""
    return _filter_areas_by_mean_profit(summary, operator.lt)


def persistently_strong_areas(summary: DataFrame) -> DataFrame:
    """The areas whose profit was above the mean area profit in both years."""
    return _filter_areas_by_mean_profit(summary, operator.gt)


def trimmed_state_benchmark(summary: DataFrame, deviations: int = 3) -> DataFrame:
    """Each state's mean sales per area in the later year, after removing outlying areas until none is left."""
    return trimmed_mean(
        filter_known_areas(summary), ["state_name"], "sales_y1", deviations
    ).withColumnsRenamed(
        {
            "row_count": "area_count",
            "kept_rows": "kept_areas",
            "mean": "trimmed_avg",
            "passes": "rounds",
        }
    )

"""Forecast next year's monthly sales per market and product as last year's level * growth * seasonality.

Each factor is estimated at a grain that has enough data: seasonality per product type, growth per product, and only
the level per market and product. The fact table is read once; all later steps work on monthly totals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    trunc,
    when,
)

from tillframe.coffee.tables import COMPARED_YEARS, CoffeeTables
from tillframe.functions.arithmetic import null_to_zero, sum_if, cast_decimals_to_double
from tillframe.functions.dates import is_before_year
from tillframe.operators.joins import join_group_aggregates
from tillframe.operators.totals import sum_by
from tillframe.sources.scratch import stage

SERIES_KEYS = ["market", "product_id"]

# A factor estimated from this many fact rows is shrunk halfway towards 1 (no effect).
SHRINKAGE_PRIOR_ROWS = 100
# Clamping bounds: sales are not expected to more than halve or double in a year, or to drop to zero in any month.
GROWTH_RANGE = (0.5, 2.0)
SEASONALITY_RANGE = (0.05, 12.0)


def monthly_totals(tables: CoffeeTables) -> DataFrame:
    """Aggregate the fact row count, actual sales and budgeted sales per market, product and month."""
    measures = ("fact_rows", "act_sales", "bud_sales")
    facts = tables.facts_with_area().withColumns(
        {"sale_month": trunc("sale_date", "month"), "fact_rows": lit(1)}
    )
    state_totals = sum_by(facts, ["state_id", "product_id", "sale_month"], *measures)
    return sum_by(
        tables.with_names(state_totals),
        [*SERIES_KEYS, "prod_type", "sale_month"],
        *measures,
    )


def _shrunk_ratio(
    observed: Column, baseline: Column, rows: Column, bounds: tuple[float, float]
) -> Column:
    """Return `observed` / `baseline`, clamped to `bounds` and shrunk towards 1, more strongly for fewer `rows`."""
    ratio = when(
        baseline > 0, observed.cast("double") / baseline.cast("double")
    ).otherwise(1.0)
    clamped = greatest(least(ratio, lit(bounds[1])), lit(bounds[0]))
    return 1 + (clamped - 1) * rows / (rows + SHRINKAGE_PRIOR_ROWS)


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute sales per product type and calendar month, relative to the type's average month."""
    monthly_sales = (
        sum_by(history, ["prod_type", "sale_month"], "act_sales", "fact_rows")
        .groupBy("prod_type", F.month("sale_month").alias("month"))
        .agg(
            avg(null_to_zero("act_sales")).alias("sales"),
            F.sum("fact_rows").alias("rows"),
        )
    )
    baseline = avg("sales").over(Window.partitionBy("prod_type"))
    seasonal_factor = _shrunk_ratio(
        col("sales"), baseline, col("rows"), SEASONALITY_RANGE
    )
    return monthly_sales.select("prod_type", "month", seasonal_factor.alias("season"))


def _compute_growth_factors(history: DataFrame, year: int) -> DataFrame:
    """Compute year-over-year growth per product from months with sales in both years, so a launch doesn't inflate it."""
    monthly_sales = history.groupBy("product_id", F.month("sale_month")).agg(
        sum_if(F.year("sale_month") == year - 1, "act_sales").alias("later"),
        sum_if(F.year("sale_month") == year - 2, "act_sales").alias("earlier"),
        sum_if(F.year("sale_month") == year - 2, "fact_rows").alias("rows"),
    )
    growth = _shrunk_ratio(
        F.sum("later"), F.sum("earlier"), F.sum("rows"), GROWTH_RANGE
    )
    return (
        monthly_sales.dropna(subset=["later", "earlier"])
        .groupBy("product_id")
        .agg(growth.alias("growth"))
    )


def forecast_year(history: DataFrame, year: int) -> DataFrame:
    """Forecast each month of `year` for every market and product in `history`, the `monthly_totals` of prior years."""
    series = history.groupBy(*SERIES_KEYS, "prod_type").agg(
        sum_if(F.year("sale_month") == year - 1, "act_sales")
        .cast("double")
        .alias("last_year"),
        F.min("sale_month").alias("first_month"),
    )
    forecast_months = (
        series.withColumn(
            "launch", F.min("first_month").over(Window.partitionBy("product_id"))
        )
        .withColumn(
            "sale_month", explode(lit([date(year, month, 1) for month in range(1, 13)]))
        )
        .withColumn("month", F.month("sale_month"))
    )
    factors = (
        join_group_aggregates(
            forecast_months,
            _compute_seasonal_factors(history),
            ["prod_type", "month"],
            "left",
        )
        .join(_compute_growth_factors(history, year), "product_id", "left")
        .fillna(1.0, subset=["season", "growth"])
    )
    # A product launched last year has a partial year of sales, so sum the seasonal factors only from its launch onwards.
    exposure = sum_if(add_months("sale_month", -12) >= col("launch"), "season").over(
        Window.partitionBy(*SERIES_KEYS)
    )
    level = greatest("last_year", lit(0.0)) / exposure
    forecast = F.round(level * col("growth") * col("season"), 4)
    return factors.select(*SERIES_KEYS, "sale_month", forecast.alias("forecast_sales"))


def forecast_against_budget(tables: CoffeeTables, year: int) -> DataFrame:
    """Forecast `year` from earlier years only, and join its actual and budgeted sales."""
    totals = stage(
        monthly_totals(tables.where(is_before_year("sale_date", year + 1))),
        "monthly_totals",
    )
    is_history = is_before_year("sale_month", year)
    forecast = forecast_year(totals.where(is_history), year)
    return join_group_aggregates(
        forecast, totals.where(~is_history), [*SERIES_KEYS, "sale_month"], "left"
    ).select(
        *SERIES_KEYS,
        "sale_month",
        null_to_zero("act_sales").alias("actual_sales"),
        null_to_zero("bud_sales").alias("budget_sales"),
        "forecast_sales",
    )


def monthly_sales_forecast(
    spark: SparkSession, data_dir: str, year: int = COMPARED_YEARS[1]
) -> DataFrame:
    """Forecast each product's monthly sales per market from earlier years, for comparison with the budget."""
    return cast_decimals_to_double(
        forecast_against_budget(CoffeeTables.read(spark, data_dir), year)
    )

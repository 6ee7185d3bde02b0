"""Budget variance reports. Actuals and budgets are summed separately, so actuals without a budget are included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, row_number, trunc, year

from tillframe.coffee.tables import CoffeeTables, filter_known_areas
from tillframe.functions.arithmetic import (
    Number,
    exceeds_percent,
    percent,
    percent_change,
)
from tillframe.functions.ordering import descending
from tillframe.operators.joins import semi_join
from tillframe.operators.ranking import top_n
from tillframe.operators.totals import sum_by

BUDGET_MEASURES = ("act_sales", "act_profit", "bud_sales", "bud_profit")


def with_variances(totals: DataFrame) -> DataFrame:
    """Add `profit_diff` and `sales_diff` (actual minus budget) to the aggregated budget measures."""
    return totals.withColumns(
        {
            "profit_diff": col("act_profit") - col("bud_profit"),
            "sales_diff": col("act_sales") - col("bud_sales"),
        }
    )


def states_over_budget(summary: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` states by profit variance among those that exceed both their profit and sales budgets.

    `summary` is the output of `CoffeeTables.area_summary`.
    """
    totals = sum_by(filter_known_areas(summary), ["state_name"], *BUDGET_MEASURES)
    states = with_variances(totals).select("state_name", "profit_diff", "sales_diff")
    over_budget_states = states.where(
        (col("profit_diff") > 0) & (col("sales_diff") > 0)
    )
    return top_n(over_budget_states, descending("profit_diff"), n, ["state_name"])


def areas_over_budget(
    summary: DataFrame,
    states: DataFrame,
    profit_pct: Number = 20,
    sales_pct: Number = 15,
) -> DataFrame:
    """Return the areas in the selected states that exceed both budgets by more than the given percentages.

    Percentages are compared before rounding and use the signed budget as the denominator: a loss of 150 against a
    budgeted loss of 100 is +50%.
    """
    areas = with_variances(
        semi_join(filter_known_areas(summary), states, ["state_name"])
    )
    return (
        areas.where(exceeds_percent("profit_diff", "bud_profit", profit_pct))
        .where(exceeds_percent("sales_diff", "bud_sales", sales_pct))
        .select(
            "state_name",
            "area_id",
            "bud_profit",
            "profit_diff",
            "bud_sales",
            "sales_diff",
            percent("profit_diff", "bud_profit").alias("profit_diff_pct"),
            percent("sales_diff", "bud_sales").alias("sales_diff_pct"),
        )
        .orderBy("state_name", "area_id")
    )


def area_budget_year_to_date(tables: CoffeeTables) -> DataFrame:
    """Compute each area's monthly sales and budget, with calendar year-to-date running totals."""
    dated_facts = tables.facts.where(col("sale_date").isNotNull())
    monthly_totals = sum_by(
        dated_facts,
        ["area_id", trunc("sale_date", "month").alias("sale_month")],
        "act_sales",
        "bud_sales",
    )
    ytd_window = Window.partitionBy("area_id", year("sale_month")).orderBy("sale_month")
    ytd_totals = tables.with_area(monthly_totals).select(
        *monthly_totals.columns,
        F.sum("act_sales").over(ytd_window).alias("ytd_sales"),
        F.sum("bud_sales").over(ytd_window).alias("ytd_budget"),
    )
    return ytd_totals.withColumn(
        "ytd_diff_pct", percent_change("ytd_budget", "ytd_sales")
    )


def area_budget_miss_streaks(tables: CoffeeTables, min_months: int = 3) -> DataFrame:
    """Find streaks of at least `min_months` consecutive months in which a known area's profit was below budget.

    A month with no rows, or with a null actual or budget total, ends the streak.
    """
    dated_facts = tables.facts.where(col("sale_date").isNotNull())
    monthly_totals = sum_by(
        dated_facts,
        ["area_id", trunc("sale_date", "month").alias("month")],
        "act_profit",
        "bud_profit",
    )
    below_budget_months = tables.with_area(
        monthly_totals.where(col("act_profit") < col("bud_profit"))
    )
    # Gaps and islands: subtracting the row number from the month maps all months in a streak to the same date.
    streak_key = add_months(
        "month", -row_number().over(Window.partitionBy("area_id").orderBy("month"))
    )
    streaks = (
        below_budget_months.withColumn("run", streak_key)
        .groupBy("area_id", "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum(col("bud_profit") - col("act_profit")).alias("shortfall"),
        )
    )
    return streaks.where(col("month_count") >= min_months).drop("run")

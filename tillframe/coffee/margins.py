"""Profit and marketing cost as percentages of sales. Thresholds and rankings use the rounded percentages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    grouping,
    lit,
    when,
)

from tillframe.coffee.tables import COMPARED_YEARS, CoffeeTables, filter_known_areas
from tillframe.functions.arithmetic import Number, decimal_lit, percent, precise_mean
from tillframe.functions.ordering import ascending, descending
from tillframe.operators.joins import semi_join, join_group_aggregates, lookup
from tillframe.operators.ranking import top_k_with_ties, top_n
from tillframe.operators.totals import cross_tab, sum_by, union_all
from tillframe.sources.scratch import stage

RATIO_MEASURES = ("act_sales", "act_profit", "act_marketing")
HIERARCHY_LEVELS = ("total", "market", "state", "area")


def _with_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "marketing_pct": percent("act_marketing", "act_sales"),
            "profit_pct": percent("act_profit", "act_sales"),
        }
    )


def compute_state_ratios(sales: DataFrame) -> DataFrame:
    """Compute marketing cost and profit as percentages of sales per state name, for use in the state rankings.

    `sales` must contain `state_name` and the `RATIO_MEASURES` at any finer grain, such as an `area_summary` passed
    through `filter_known_areas`.
    """
    totals = sum_by(sales, ["state_name"], *RATIO_MEASURES)
    return _with_ratios(totals).select("state_name", "marketing_pct", "profit_pct")


def lowest_marketing_states(ratios: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` states with the lowest marketing cost relative to sales."""
    return top_n(
        ratios.select("state_name", "marketing_pct"),
        ascending("marketing_pct"),
        n,
        ["state_name"],
    )


def highest_marketing_states(ratios: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` states with the highest marketing cost relative to sales, with their margins."""
    return top_n(ratios, descending("marketing_pct"), n, ["state_name"])


def highest_margin_states(ratios: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` states with the highest profit margin."""
    return top_n(
        ratios.select("state_name", "profit_pct"),
        descending("profit_pct"),
        n,
        ["state_name"],
    )


def avg_state_margin(ratios: DataFrame) -> DataFrame:
    """Return a single row with the unweighted mean of the state profit margins."""
    return ratios.agg(precise_mean("profit_pct").alias("avg_profit_pct"))


def marketing_justified_states(ratios: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` states by marketing share, flagging those with a margin above the mean of all states."""
    top_states = highest_marketing_states(ratios, n).withColumn(
        "avg_profit_pct", avg_state_margin(ratios).scalar()
    )
    return top_states.withColumn(
        "justified", coalesce(col("profit_pct") > col("avg_profit_pct"), lit(False))
    )


def low_margin_areas(
    summary: DataFrame, states: DataFrame, max_pct: Number = 25
) -> DataFrame:
    """Filter an `area_summary` to the areas in the selected states with a margin below `max_pct`."""
    return (
        _with_ratios(semi_join(filter_known_areas(summary), states, ["state_name"]))
        .where(col("profit_pct") < decimal_lit(max_pct))
        .select("state_name", "area_id", "marketing_pct", "profit_pct")
        .orderBy("state_name", desc_nulls_first("marketing_pct"), "area_id")
    )


def least_marketed_products(
    product_totals: DataFrame, states: DataFrame, k: int = 3
) -> DataFrame:
    """Return the bottom `k` product names by marketing cost per selected state, from `state_product_totals`."""
    costs = sum_by(
        semi_join(product_totals, states, ["state_name"]),
        ["state_name", "prod_name"],
        "act_marketing",
    )
    return (
        top_k_with_ties(costs, ascending("act_marketing"), k, ["state_name"])
        .select("state_name", "prod_name", col("act_marketing").alias("marketing_cost"))
        .orderBy("state_name", asc_nulls_last("marketing_cost"))
    )


def high_margin_products(tables: CoffeeTables, min_pct: Number = 15) -> DataFrame:
    """Return the product names with a margin above `min_pct`, sorted by sales descending."""
    product_totals = sum_by(tables.facts, ["product_id"], "act_sales", "act_profit")
    return (
        lookup(product_totals, {"product_id": tables.products})
        .groupBy("prod_name")
        .agg(
            F.sum("act_sales").alias("total_sales"),
            F.sum("act_profit").alias("total_profit"),
        )
        .select(
            "prod_name",
            "total_sales",
            percent("total_profit", "total_sales").alias("margin_pct"),
        )
        .where(col("margin_pct") > decimal_lit(min_pct))
        .orderBy(desc("total_sales"))
    )


def line_dominant_areas(
    tables: CoffeeTables, year: int = COMPARED_YEARS[0], factor: Number = 2
) -> DataFrame:
    """Return the areas where Leaves profit exceeds `factor` times Beans profit in `year`, even if negative."""
    product_lines = {"beans_profit": "Beans", "leaves_profit": "Leaves"}
    profit = cross_tab(
        tables.in_years(year).facts_with_product(),
        ["area_id"],
        "prod_line",
        product_lines,
        "act_profit",
    )
    dominant_areas = profit.where(
        col("leaves_profit") > col("beans_profit") * decimal_lit(factor)
    )
    return tables.with_area(dominant_areas).select("area_id", *product_lines)


def hierarchy_scorecard(summary: DataFrame) -> DataFrame:
    """Compute sales, ratios, profit variance and share of parent sales at area, state, market and total level."""
    measures = (*RATIO_MEASURES, "bud_profit")
    areas = stage(
        filter_known_areas(summary).select(
            "market", "state_name", "area_id", *measures
        ),
        "area_totals",
    )
    rollup_totals = areas.rollup("market", "state_name").agg(
        (2 - grouping("market") - grouping("state_name")).alias("depth"),
        *[F.sum(measure).alias(measure) for measure in measures],
    )
    parents = rollup_totals.select(
        (col("depth") + 1).alias("depth"),
        col("market").alias("parent_market"),
        col("state_name").alias("parent_state"),
        col("act_sales").alias("parent_sales"),
    )
    nodes = union_all(
        [rollup_totals, areas.withColumn("depth", lit(HIERARCHY_LEVELS.index("area")))]
    ).withColumns(
        {
            "parent_market": when(
                col("depth") > HIERARCHY_LEVELS.index("market"), col("market")
            ),
            "parent_state": when(
                col("depth") > HIERARCHY_LEVELS.index("state"), col("state_name")
            ),
        }
    )
    return _with_ratios(
        join_group_aggregates(
            nodes, parents, ["depth", "parent_market", "parent_state"], "left"
        )
    ).select(
        lit(list(HIERARCHY_LEVELS))[col("depth")].alias("level"),
        "market",
        "state_name",
        "area_id",
        col("act_sales").alias("total_sales"),
        "profit_pct",
        "marketing_pct",
        (col("act_profit") - col("bud_profit")).alias("profit_diff"),
        percent("act_sales", "parent_sales").alias("parent_share_pct"),
    )

"""Profit and sales changes between two years by area, with product-level breakdowns.

Each `summary` argument is the output of `CoffeeTables.area_summary`, which determines the two years compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first

from tillframe.coffee.tables import (
    COMPARED_YEARS,
    CoffeeTables,
    Years,
    compare_years,
    filter_known_areas,
)
from tillframe.functions.arithmetic import null_to_zero, percent_change, sum_if
from tillframe.functions.ordering import descending
from tillframe.operators.joins import semi_join, lookup
from tillframe.operators.ranking import rank_within, top_n


def top_declining_areas(summary: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` areas with the largest profit decline, including growing areas if fewer than `n` declined.

    Only areas with a relative change are ranked: profit must be non-null in both years, differ between them and be
    non-zero in the base year.
    """
    changed_areas = filter_known_areas(summary).where(
        (col("profit_y0") != col("profit_y1")) & (col("profit_y0") != 0)
    )
    decline = (col("profit_y0") - col("profit_y1")).alias("profit_decline")
    areas = changed_areas.select(
        "area_id", "state_name", "profit_y0", "profit_y1", decline
    )
    return top_n(areas, descending("profit_decline"), n, ["area_id"])


def declining_products(
    tables: CoffeeTables, areas: DataFrame, years: Years = COMPARED_YEARS
) -> DataFrame:
    """Return the product names in the selected areas that sold in both years and declined in profit."""
    dimensions = {
        "area_id": areas.select("area_id", "state_name"),
        "product_id": tables.products,
    }
    facts = lookup(tables.in_years(*years).facts, dimensions)
    group_keys = ["area_id", "state_name", "prod_name"]
    return (
        compare_years(facts, group_keys, "act_profit", years, "profit")
        .select(
            *group_keys, (col("profit_y0") - col("profit_y1")).alias("profit_decline")
        )
        .where(col("profit_decline") > 0)
        .orderBy("area_id", desc("profit_decline"))
    )


def _compute_sales_changes(summary: DataFrame) -> DataFrame:
    return summary.select(
        "area_id",
        "state_name",
        "sales_y0",
        "sales_y1",
        (col("sales_y1") - col("sales_y0")).alias("sales_diff"),
        percent_change("sales_y0", "sales_y1").alias("sales_diff_pct"),
    )


def area_sales_change(summary: DataFrame, areas: DataFrame) -> DataFrame:
    """Return both years' sales for the selected areas, with the change as an amount and a percentage."""
    return _compute_sales_changes(semi_join(summary, areas, ["area_id"]))


def sort_by_steepest_decline(sales_changes: DataFrame) -> DataFrame:
    """Sort the result of `area_sales_change` by percentage change, ascending with nulls last."""
    return sales_changes.orderBy(asc_nulls_last("sales_diff_pct"), "area_id")


def area_sales_growth(summary: DataFrame) -> DataFrame:
    """Return the percentage sales growth of each area with sales in both years, in descending order.

    Growth from zero is null and sorts first.
    """
    areas_with_sales = filter_known_areas(summary).dropna(
        subset=["sales_y0", "sales_y1"]
    )
    return (
        _compute_sales_changes(areas_with_sales)
        .drop("sales_diff")
        .orderBy(desc_nulls_first("sales_diff_pct"), "area_id")
    )


def area_product_year_pivot(
    tables: CoffeeTables, years: Years = COMPARED_YEARS
) -> DataFrame:
    """Pivot profit by year for each area and product name, ranked within the area by profit increase.

    Includes every pair that has ever had a sale, even outside the two compared years.
    """
    profit = compare_years(
        tables.facts_with_product(),
        ["area_id", "prod_name"],
        "act_profit",
        years,
        "profit",
    )
    rank = rank_within(["area_id"], descending("profit_increase", nulls_first=False))
    return (
        tables.with_area(profit)
        .select(
            *profit.columns,
            (col("profit_y1") - col("profit_y0")).alias("profit_increase")
        )
        .withColumn("area_rank", rank.cast("long"))
    )


def area_profit_bridge(
    tables: CoffeeTables, years: Years = COMPARED_YEARS
) -> DataFrame:
    """Break down each area's profit change into added, dropped, growing and shrinking products.

    The components sum to the total change.
    """
    product_profits = compare_years(
        tables.in_years(*years).facts,
        ["area_id", "product_id"],
        "act_profit",
        years,
        "profit",
    )
    profit_y0 = col("profit_y0")
    profit_y1 = col("profit_y1")
    aggregations = {
        "profit_y0": F.sum(profit_y0),
        "from_added": sum_if(profit_y0.isNull(), profit_y1),
        "from_dropped": sum_if(profit_y1.isNull(), -profit_y0),
        "from_growing": sum_if(profit_y1 > profit_y0, profit_y1 - profit_y0),
        "from_shrinking": sum_if(profit_y1 < profit_y0, profit_y1 - profit_y0),
        "profit_y1": F.sum(profit_y1),
    }
    bridges = (
        product_profits.where(profit_y0.isNotNull() | profit_y1.isNotNull())
        .groupBy("area_id")
        .agg(
            *[null_to_zero(amount).alias(name) for name, amount in aggregations.items()]
        )
    )
    return tables.with_area(bridges).select(*bridges.columns)

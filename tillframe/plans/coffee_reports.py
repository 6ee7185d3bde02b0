"""End-to-end pipeline for the coffee sales reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillframe.coffee import area_trends, benchmarks, budget, margins, market_growth
from tillframe.coffee.tables import (
    COMPARED_YEARS,
    CoffeeTables,
    Years,
    filter_known_areas,
)
from tillframe.concurrency import run_concurrently
from tillframe.functions.arithmetic import cast_decimals_to_double
from tillframe.operators.joins import semi_join
from tillframe.plans.run import ReportRun, build_run_signature
from tillframe.sources.scratch import resolve_output_dir
from tillframe.sources.specs import COFFEE_TABLES


class _CoffeeReports:
    """Independent branches of the report pipeline. Most stage a selection and then drill down from the staged table.

    All but three outputs are derived from two aggregates of the facts: one by area, and one by state and product.
    """

    def __init__(self, run: ReportRun, tables: CoffeeTables, years: Years):
        self.run = run
        self.tables = tables
        self.years = years
        self.by_area, self.by_product = run_concurrently(
            tables.facts.sparkSession,
            lambda: run.write("work", "area_summary", tables.area_summary(years)),
            lambda: run.write(
                "work",
                "state_product_totals",
                tables.state_product_totals(*margins.RATIO_MEASURES),
            ),
        )
        self.ratios = margins.compute_state_ratios(filter_known_areas(self.by_area))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        return self.run.write("staged", name, cast_decimals_to_double(df))

    def report(self, name: str, df: DataFrame) -> None:
        self.run.write("report", name, cast_decimals_to_double(df))

    def strands(self) -> list[Callable[[], None]]:
        return [
            self.declining_profit,
            self.weak_areas,
            self.state_benchmark,
            self.over_budget,
            self.market_growth,
            self.low_marketing,
            self.high_marketing,
            self.product_lines,
            self.area_growth,
        ]

    def state_benchmark(self) -> None:
        # The staged table stores the averages as doubles, but the comparison needs exact values.
        exact_averages_df = self.run.write(
            "work",
            "exact_state_averages",
            benchmarks.state_avg_area_sales(self.by_area),
        )
        averages_df = semi_join(
            exact_averages_df,
            self.stage("state_avg_area_sales", exact_averages_df),
            ["state_name"],
        )
        self.report(
            "areas_above_state_avg",
            benchmarks.areas_above_state_avg(self.by_area, averages_df),
        )

    def product_lines(self) -> None:
        self.report("high_margin_products", margins.high_margin_products(self.tables))
        self.report(
            "line_dominant_areas",
            margins.line_dominant_areas(self.tables, self.years[0]),
        )

    def declining_profit(self) -> None:
        areas_df = self.stage(
            "top_declining_areas", area_trends.top_declining_areas(self.by_area)
        )
        self.report(
            "declining_products",
            area_trends.declining_products(self.tables, areas_df, self.years),
        )

    def over_budget(self) -> None:
        states_df = self.stage(
            "states_over_budget", budget.states_over_budget(self.by_area)
        )
        self.report(
            "areas_over_budget", budget.areas_over_budget(self.by_area, states_df)
        )

    def market_growth(self) -> None:
        self.report(
            "top_growth_products",
            market_growth.top_growth_products(self.by_product, self.years),
        )
        types_df = self.stage(
            "top_growth_types",
            market_growth.top_growth_types(self.by_product, self.years),
        )
        self.report(
            "growth_type_products",
            market_growth.growth_type_products(self.by_product, types_df, self.years),
        )

    def low_marketing(self) -> None:
        self.report(
            "lowest_marketing_states", margins.lowest_marketing_states(self.ratios)
        )
        states_df = self.stage(
            "highest_margin_states", margins.highest_margin_states(self.ratios)
        )
        self.report(
            "least_marketed_products",
            margins.least_marketed_products(self.by_product, states_df),
        )

    def high_marketing(self) -> None:
        self.report("avg_state_margin", margins.avg_state_margin(self.ratios))
        states_df = self.stage(
            "highest_marketing_states", margins.highest_marketing_states(self.ratios)
        )
        self.report(
            "low_margin_areas", margins.low_margin_areas(self.by_area, states_df)
        )

    def weak_areas(self) -> None:
        weak_areas_df = benchmarks.persistently_weak_areas(self.by_area)
        with self.run.temporary(
            "staged", "persistently_weak_areas", weak_areas_df
        ) as areas_df:
            changes_df = area_trends.area_sales_change(self.by_area, areas_df)
            self.report(
                "weak_area_sales_change",
                area_trends.sort_by_steepest_decline(changes_df),
            )

    def area_growth(self) -> None:
        self.report("area_sales_growth", area_trends.area_sales_growth(self.by_area))


def coffee_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = COMPARED_YEARS,
    run_id: str | None = None,
) -> DataFrame:
    """Write the seven staged tables and thirteen reports of the coffee analysis, and return one row per output.

    The weak areas table is dropped once its report is written. Outputs completed by an earlier run with the same input
    files, years and `run_id` are reused, so rerunning an interrupted job resumes it.
    """
    output_dir = resolve_output_dir(spark, output_dir, "coffee_reports")
    run = ReportRun(
        spark,
        output_dir,
        build_run_signature(
            spark, data_dir, COFFEE_TABLES, years=list(years), run_id=run_id
        ),
    )
    run_concurrently(
        spark, *_CoffeeReports(run, CoffeeTables.read(spark, data_dir), years).strands()
    )
    return run.finish("staged", "report")

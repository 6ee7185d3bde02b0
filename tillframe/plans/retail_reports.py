"""End-to-end pipeline for the retail order reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillframe.concurrency import run_concurrently
from tillframe.functions.arithmetic import cast_decimals_to_double
from tillframe.plans.retail_load import load_tables, get_loaded_row_count
from tillframe.plans.run import ReportRun, build_run_signature
from tillframe.retail import customers, pricing, products, returns
from tillframe.retail.tables import RetailTables
from tillframe.sources.scratch import (
    Materializer,
    resolve_output_dir,
    temporary_staging,
)
from tillframe.sources.specs import RETAIL_TABLES
from tillframe.sources.versions import VersionedOutput

Report = Callable[..., DataFrame]

# Reports in the same group share one pre-aggregation of the order lines.
RETURN_REPORTS = ("returned_sales", "top_returning_customers")
CUSTOMER_REPORTS = ("top_customers", "all_category_buyers", "low_share_categories")
PRODUCT_REPORTS = (
    "price_gap_total",
    "top_products_in_year",
    "top_margin_products",
    "bottom_products",
)


def _get_reports(year: int) -> dict[str, Report]:
    return {
        "return_rate": returns.return_rate,
        "returned_sales": returns.returned_sales,
        "top_returning_customers": returns.top_returning_customers,
        "top_customers": customers.top_customers,
        "all_category_buyers": customers.all_category_buyers,
        "low_share_categories": customers.low_share_categories,
        "price_gap_total": pricing.price_gap_total,
        "price_gap_by_region": pricing.price_gap_by_region,
        "products_with_digits": products.products_with_digits,
        "top_products_in_year": partial(products.top_products_in_year, year=year),
        "top_margin_products": products.top_margin_products,
        "bottom_products": products.bottom_products,
    }


def _compute_shared_totals(
    tables: RetailTables, year: int, run: ReportRun, keep: Materializer
) -> dict[str, DataFrame]:
    """Aggregate the order lines once per report group and return the totals keyed by report name."""
    aggregators = {
        RETURN_REPORTS: returns.returned_totals,
        CUSTOMER_REPORTS: customers.category_totals,
        PRODUCT_REPORTS: partial(products.product_totals, year=year),
    }

    def compute_group_totals(group: tuple[str, ...]) -> DataFrame:
        totals_df = aggregators[group](tables)
        # Skip materialization for completed groups, so that a resumed run never recomputes their totals.
        return (
            totals_df
            if all(run.has("report", name) for name in group)
            else keep(totals_df)
        )

    group_totals = run_concurrently(
        tables.order_lines.sparkSession,
        *[partial(compute_group_totals, group) for group in aggregators],
    )
    return {
        name: totals_df
        for group, totals_df in zip(aggregators, group_totals)
        for name in group
    }


def retail_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = products.REPORT_YEAR,
    run_id: str | None = None,
) -> DataFrame:
    """Load the five retail tables, write twelve reports from the loaded rows, and return one summary row per output.

    Rejected rows are excluded from all reports. Outputs already completed for the same input files, year and `run_id`
    are reused, so restarting an interrupted run resumes it.
    """
    output_dir = resolve_output_dir(spark, output_dir, "retail_reports")
    signature = build_run_signature(spark, data_dir, RETAIL_TABLES, run_id=run_id)
    run = ReportRun(spark, output_dir, {**signature, "year": year})

    table_output = VersionedOutput(spark, f"{output_dir}/tables")
    version = load_tables(RetailTables.read(spark, data_dir), table_output, signature)
    loaded_tables = RetailTables.read(spark, version.path)
    for spec in RETAIL_TABLES:
        run.record_count("table", spec.name, get_loaded_row_count(version, spec))

    with temporary_staging(spark, "retail_totals") as materialize:
        shared_totals = _compute_shared_totals(loaded_tables, year, run, materialize)

        def write_report(name: str, report: Report) -> None:
            report_df = (
                report(loaded_tables, totals=shared_totals[name])
                if name in shared_totals
                else report(loaded_tables)
            )
            run.write("report", name, cast_decimals_to_double(report_df))

        run_concurrently(
            spark,
            *[
                partial(write_report, name, report)
                for name, report in _get_reports(year).items()
            ],
        )
    return run.finish("table", "report").drop("kept")

"""Reports over running totals with low-cardinality keys: states by month, markets by product, managers by week.

Each micro-batch is aggregated by the same code as the batch reports, which handles skewed area, customer and product
keys in a way that a stream-static join cannot. Its totals are merged into the stored totals, which feed the report.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    lit,
    trunc,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from tillframe.coffee.budget import BUDGET_MEASURES, with_variances
from tillframe.coffee.market_growth import top_growth_products
from tillframe.coffee.tables import COMPARED_YEARS, CoffeeTables, Years
from tillframe.functions.arithmetic import cast_decimals_to_double
from tillframe.functions.dates import week_start
from tillframe.operators.totals import add_up, sum_by
from tillframe.retail.pricing import PRICE_TOTAL_COLUMNS, price_total_aggregates
from tillframe.retail.tables import RetailTables
from tillframe.sources.incremental import IncrementalTable
from tillframe.sources.versions import VersionedOutput
from tillframe.streaming.runtime import start

REPORT_TABLE_NAME = "report"


def _start_incremental_report(
    stream: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
    build_report: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that updates running totals and republishes the report after each micro-batch.

    `aggregate_batch` reduces a batch to additive totals per key, and `build_report` derives the report from all totals.
    """
    totals = IncrementalTable(
        stream.sparkSession, f"{output_dir}/totals", partial(add_up, keys=keys)
    )
    report = VersionedOutput(stream.sparkSession, f"{output_dir}/{REPORT_TABLE_NAME}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.merge(batch_id, aggregate_batch(batch_df))
        previous = report.current()
        latest = report.publish(
            {REPORT_TABLE_NAME: cast_decimals_to_double(build_report(totals.read()))}
        )
        report.remove_own_versions(
            keep=frozenset(version.name for version in (previous, latest) if version)
        )

    return start(stream, output_dir, process_batch, interval)


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a job's report as of its last completed micro-batch."""
    return VersionedOutput(spark, f"{output_dir}/{REPORT_TABLE_NAME}").read(
        REPORT_TABLE_NAME
    )


def start_state_month_budget(
    postings: DataFrame,
    tables: CoffeeTables,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each state's sales and budget variances by sale month. `tables` supplies the dimensions."""
    keys = ["state_name", "sale_month"]
    measures = ("fact_rows", *BUDGET_MEASURES)
    dated_postings = postings.where(col("sale_date").isNotNull()).select(
        "area_id",
        trunc("sale_date", "month").alias("sale_month"),
        lit(1).alias("fact_rows"),
        *BUDGET_MEASURES,
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        state_totals = sum_by(
            tables.replace(facts=batch_df).facts_with_area(),
            ["state_id", "sale_month"],
            *measures,
        )
        return sum_by(state_totals.join(tables.states, "state_id"), keys, *measures)

    def build_report(totals: DataFrame) -> DataFrame:
        total_sales = col("act_sales").alias("total_sales")
        return with_variances(totals).select(
            *keys, "fact_rows", total_sales, "sales_diff", "profit_diff"
        )

    return _start_incremental_report(
        dated_postings, output_dir, keys, aggregate_batch, build_report, interval
    )


def start_top_growth_products(
    postings: DataFrame,
    tables: CoffeeTables,
    output_dir: str,
    years: Years = COMPARED_YEARS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each market's top three products by profit growth. `tables` supplies the dimensions."""
    keys = ["market", "prod_name", "sale_date"]
    profits = postings.select("area_id", "product_id", "sale_date", "act_profit")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return sum_by(
            tables.replace(facts=batch_df).state_product_totals("act_profit"),
            keys,
            "act_profit",
        )

    build_report = partial(top_growth_products, years=years)
    return _start_incremental_report(
        profits, output_dir, keys, aggregate_batch, build_report, interval
    )


def start_price_gap_windows(
    lines: DataFrame,
    tables: RetailTables,
    output_dir: str,
    weeks: int = 4,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each manager's mean charged and list price over sliding windows of `weeks` weeks starting every Monday.

    Lines are pre-aggregated by week, so only the weekly totals are exploded into the overlapping windows.
    """
    keys = ["region_id", "week"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        enriched_lines = tables.replace(
            order_lines=batch_df
        ).lines_with_product_and_customer()
        totals = enriched_lines.groupBy(*keys).agg(
            count("*").alias("line_count"), *price_total_aggregates()
        )
        return tables.with_manager(totals).select(*totals.columns)

    def build_report(totals: DataFrame) -> DataFrame:
        window_start = explode(
            array(*[date_sub("week", 7 * week_offset) for week_offset in range(weeks)])
        )
        windowed_totals = totals.withColumn("window_start", window_start)
        return sum_by(
            windowed_totals,
            ["region_id", "window_start"],
            "line_count",
            *PRICE_TOTAL_COLUMNS,
        ).select(
            "region_id",
            "window_start",
            "line_count",
            try_divide(col("charged").cast("double"), "charged_lines").alias(
                "avg_actual"
            ),
            try_divide(col("listed").cast("double"), "listed_lines").alias("avg_list"),
        )

    dated_lines = lines.where(col("order_date").isNotNull()).select(
        "cust_id",
        "prod_id",
        week_start("order_date").alias("week"),
        "qty",
        "discount",
        "ship_cost",
        "line_sales",
    )
    return _start_incremental_report(
        dated_lines, output_dir, keys, aggregate_batch, build_report, interval
    )

"""Run a batch of analyses, each parameterized with its own years, thresholds, limits, status or pattern."""

import inspect
import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillframe.coffee import queries as coffee
from tillframe.concurrency import run_concurrently
from tillframe.operators.totals import union_all
from tillframe.retail import queries as retail
from tillframe.sources.scratch import resolve_output_dir, staging_scope
from tillframe.sources.versions import VersionedOutput

ANALYSES = {
    name: function
    for module in (coffee, retail)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@dataclass(frozen=True)
class ReportRequest:
    """A coffee or retail analysis to run, with parameter overrides and a `control` column to sum as a control total.

    The report name defaults to the analysis name. Set `output_name` to request the same analysis more than once.
    """

    analysis: str
    parameters: Mapping[str, Any] = field(default_factory=dict)
    control: str | None = None
    output_name: str | None = None

    def __post_init__(self) -> None:
        if self.analysis not in ANALYSES:
            raise ValueError(f"there is no analysis {self.analysis}")
        allowed_params = inspect.signature(
            ANALYSES[self.analysis]
        ).parameters.keys() - {"spark", "data_dir", "output_dir"}
        if unknown_params := self.parameters.keys() - allowed_params:
            raise ValueError(
                f"{self.analysis} has no parameter {', '.join(sorted(unknown_params))}"
            )
        if not re.fullmatch(r"[A-Za-z][\w-]*", self.name):
            raise ValueError(f"{self.name} cannot name a report")

    @property
    def name(self) -> str:
        """The name under which the report is written."""
        return self.output_name or self.analysis


STANDARD_REQUESTS = (
    ReportRequest("areas_above_state_avg", {"year": 2012, "factor": 4}, "area_sales"),
    ReportRequest("high_margin_products", {"min_pct": 25}, "total_sales"),
    ReportRequest(
        "declining_products", {"years": (2011, 2012), "n": 20}, "profit_decline"
    ),
    ReportRequest(
        "areas_over_budget", {"n": 8, "profit_pct": 10, "sales_pct": 5}, "profit_diff"
    ),
    ReportRequest(
        "top_growth_products", {"years": (2011, 2012), "k": 5}, "profit_increase"
    ),
    ReportRequest("low_margin_areas", {"n": 10, "max_pct": 20}, "marketing_pct"),
    ReportRequest("weak_area_sales_change", {"years": (2011, 2012)}, "sales_y1"),
    ReportRequest("returned_sales", {"status": "Cancelled"}, "sales_returned"),
    ReportRequest("top_customers", {"k": 50}, "total_sales"),
    ReportRequest("low_share_categories", {"max_pct": 5}, "category_sales"),
    ReportRequest("top_products_in_year", {"year": 2013, "k": 20}, "total_sales"),
    ReportRequest("products_with_digits", {"pattern": "[0-9]{3}"}),
)


def _write_report(
    spark: SparkSession, data_dir: str, output_dir: str, request: ReportRequest
) -> DataFrame:
    """Write one report and return its summary row."""
    output = VersionedOutput(spark, f"{output_dir}/report/{request.name}")
    with staging_scope():
        report_df = ANALYSES[request.analysis](spark, data_dir, **request.parameters)
        written_df = output.publish(
            {request.name: report_df}, request=repr(request)
        ).read(request.name)
    control_total = (
        F.sum(request.control or lit(None)).cast("double").alias("control_total")
    )
    return written_df.agg(
        lit(request.name).alias("output_name"),
        count("*").alias("row_count"),
        control_total,
    )


def report_request_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: Sequence[ReportRequest] | str | None = None,
) -> DataFrame:
    """Write one report per request and return each report's row count and control total.

    `requests` can also be a JSON list, such as [{"analysis": "top_customers", "parameters": {"k": 50}}]. It defaults
    to the twelve standard requests. An unknown analysis or parameter raises ValueError before anything is written.
    """
    if isinstance(requests, str):
        requests = [ReportRequest(**request) for request in json.loads(requests)]
    requests = STANDARD_REQUESTS if requests is None else requests
    if not requests or len({request.name for request in requests}) < len(requests):
        raise ValueError(
            "a run needs at least one request, and each needs a name of its own"
        )
    output_dir = resolve_output_dir(spark, output_dir, "report_requests")
    summary_dfs = run_concurrently(
        spark,
        *[
            partial(_write_report, spark, data_dir, output_dir, request)
            for request in requests
        ],
    )
    return (
        VersionedOutput(spark, f"{output_dir}/summary")
        .publish({"summary": union_all(summary_dfs)})
        .read("summary")
    )

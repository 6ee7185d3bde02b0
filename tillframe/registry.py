"""Registry of all queries and jobs that run on an input directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillframe.coffee import queries as coffee_queries
from tillframe.extracts import (
    combinations,
    figures,
    rankings,
    selections,
    stored,
    summaries,
)
from tillframe.models import (
    cross_sell,
    forecast,
    marketing_response,
    return_risk,
    segments,
)
from tillframe.plans import (
    archive,
    cascade,
    coffee_marts,
    coffee_reports,
    feeds,
    file_transfer,
    report_requests,
    retail_feeds,
    retail_load,
    retail_reports,
)
from tillframe.quality import queries as quality_queries
from tillframe.retail import queries as retail_queries
from tillframe.streaming import queries as streaming_queries

Query = Callable[..., DataFrame]

MODULES = {
    "coffee": (coffee_queries,),
    "retail": (retail_queries,),
    "checks": (quality_queries,),
    "runs": (coffee_reports, retail_reports, report_requests),
    "jobs": (
        retail_load,
        retail_feeds,
        file_transfer,
        feeds,
        cascade,
        archive,
        coffee_marts,
    ),
    "streams": (streaming_queries,),
    "models": (marketing_response, return_risk, segments, forecast, cross_sell),
    "extracts": (stored, selections, figures, combinations, summaries, rankings),
}


def get_group_queries(group: str) -> dict[str, Query]:
    """Return the public functions in a group's modules whose first parameters are `spark` and an input directory."""
    return {
        name: function
        for module in MODULES[group]
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        in (["spark", "data_dir"], ["spark", "csv_dir"])
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all groups, keyed by name."""
    return {
        name: query
        for group in MODULES
        for name, query in get_group_queries(group).items()
    }

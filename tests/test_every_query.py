"""Run every query on sample, edge-case and empty tables, comparing it with its SQL definition if it has one."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests.comparing import assert_matches_sql, plan_of
from tillframe.definitions import get_sql_definition
from tillframe.operators import joins
from tillframe.registry import get_all_queries

QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if "data_dir" in signature(query).parameters
}

# Names of the Spark session and data directory fixtures for each scenario.
FIXTURES_BY_SCENARIO = {
    "sample": ("spark", "sample_dir"),
    "awkward_without_broadcasts": ("spark_without_broadcasts", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def check_query(name: str, spark: SparkSession, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan_of(result)
    if sql := get_sql_definition(QUERIES[name]):
        assert_matches_sql(result, sql, data_dir)
    else:
        result.collect()


@pytest.fixture(scope="module")
def checks(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in getattr(item, "fixturenames", ())
    ]
    pool = ThreadPoolExecutor(5)
    # Sample every row so that hot keys are detected even in the small edge-case tables.
    with patch.object(joins, "PROBE_FRACTION", 1.0):
        yield {
            (case["setting"], case["name"]): pool.submit(
                check_query,
                case["name"],
                *map(request.getfixturevalue, FIXTURES_BY_SCENARIO[case["setting"]]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("setting", FIXTURES_BY_SCENARIO)
def test_query(checks, setting, name):
    checks[setting, name].result()


def test_every_sql_file_defines_a_query():
    packages = {query.__module__.rpartition(".")[0] for query in QUERIES.values()}
    sql_files = {
        path.stem
        for package in packages
        for path in Path(str(files(package))).glob("sql/*.sql")
    }
    assert sql_files == {
        name for name, query in QUERIES.items() if get_sql_definition(query)
    }

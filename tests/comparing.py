"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillframe.sources.specs import ALL_TABLES

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for spec in ALL_TABLES:
        path = Path(data_dir, f"{spec.name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).select(
                *spec.columns
            ).create_view(spec.name)
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def plan_of(frame: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive query execution (AQE) plan."""
    return frame._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error rarely affects row order."""
    exact_values = [
        (value is None, str(value)) if not isinstance(value, float) else (False, "")
        for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def collect_rows(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in frame.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        type_names = [str(data_type).lower() for data_type in result.types]
        expected_dtypes = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(result.columns, type_names)
        ]
        assert (
            frame.dtypes == expected_dtypes
        ), f"got {frame.dtypes}, expected {expected_dtypes}"
        assert_same_rows(frame, result.fetchall())

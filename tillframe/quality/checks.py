"""Constraint violation reports. Each check scans its table once, regardless of how many columns it covers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from tillframe.quality import rules
from tillframe.sources.specs import TableSpec
from tillframe.sources.table_set import TableSet


def _find_violations(
    df: DataFrame,
    spec: TableSpec,
    conditions: Mapping[str, Column],
    details: Mapping[str, Sequence[Column]],
) -> DataFrame:
    """Return one row per input row and violating column, with `table_name`, `column_name` and that column's details."""
    violations = [
        when(condition, struct(lit(column).alias("column_name"), *details[column]))
        for column, condition in conditions.items()
    ]
    invalid_df = df.where(rules.any_of(*conditions.values()))
    return invalid_df.select(
        lit(spec.name).alias("table_name"), inline(array_compact(array(*violations)))
    )


def _row_id(spec: TableSpec) -> Column:
    return col(next(iter(spec.columns))).alias("row_id")


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their `row_count`."""
    key_counts_df = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return key_counts_df.where((col("row_count") > 1) | rules.has_null(*keys))


def find_foreign_key_violations(
    df: DataFrame, spec: TableSpec, parents: TableSet
) -> DataFrame:
    """Return each orphaned foreign key value as `missing_id`, with the primary key of the referencing row."""
    conditions = {column: rules.is_orphan(column) for column in spec.foreign_keys}
    details = {
        column: [col(column).alias("missing_id"), *map(col, spec.primary_key)]
        for column in conditions
    }
    return _find_violations(
        rules.join_parent_tables(df, spec, parents), spec, conditions, details
    )


def find_domain_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each value not in its column's allowed values as `bad_value`, with the row's first column as `row_id`."""
    conditions = {
        column: rules.is_out_of_domain(spec, column) for column in spec.allowed
    }
    details = {
        column: [_row_id(spec), col(column).alias("bad_value")] for column in conditions
    }
    return _find_violations(df, spec, conditions, details)


def find_size_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the `actual_size` and `size_limit` of each oversized value, with the row's first column as `row_id`."""
    sizes = {
        column: rules.size_of(col(column), spec.columns[column])
        for column in spec.max_size
    }
    conditions = {
        column: sizes[column] > limit for column, limit in spec.max_size.items()
    }
    details = {
        column: [
            _row_id(spec),
            sizes[column].alias("actual_size"),
            lit(limit).alias("size_limit"),
        ]
        for column, limit in spec.max_size.items()
    }
    return _find_violations(df, spec, conditions, details)

"""Sums and cross-tabulations. Each is a single aggregation with map-side partial aggregation before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillframe.functions.arithmetic import as_column, sum_if


def sum_by(df: DataFrame, keys: Sequence[Column | str], *measures: str) -> DataFrame:
    """Sum measures per key, preserving their names so that the result can be rolled up to a coarser grain."""
    return df.groupBy(*keys).agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )


def add_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine partial totals by summing all non-key columns per key, preserving column order and types."""
    summed_df = sum_by(
        totals, keys, *[name for name in totals.columns if name not in keys]
    )
    return summed_df.select(
        *[col(field.name).cast(field.dataType) for field in totals.schema]
    )


def cross_tab(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: Column | str,
    pivot_values: Mapping[str, object],
    measure: str,
) -> DataFrame:
    """Pivot to one row per key, with one summed column per {output column: value of `pivot_col`} entry.

    Empty cells are null, and a key that occurs only with unlisted values is retained with all cells null. Conditional
    sums need one shuffle, whereas `pivot` needs two.
    """
    agg_exprs = [
        sum_if(as_column(pivot_col) == value, measure).alias(name)
        for name, value in pivot_values.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Top-N and ranking operators. Ranks follow SQL RANK semantics: one plus the number of strictly preceding rows."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from tillframe.concurrency import run_concurrently
from tillframe.functions.ordering import SortOrder
from tillframe.operators.joins import lookup
from tillframe.operators.totals import sum_by
from tillframe.session import get_shuffle_partitions
from tillframe.sources.scratch import stage


def sort_rows(df: DataFrame, *orders: SortOrder) -> DataFrame:
    """Sort a DataFrame of any size. The input partition ID breaks ties, so skewed values are split across tasks."""
    sort_keys = [*[order.sort_key for order in orders], "_origin"]
    salted_df = df.withColumn("_origin", spark_partition_id())
    # Fix the partition count, or AQE would coalesce the highly compressible partitions of tied rows again.
    return (
        salted_df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *sort_keys
        )
        .orderBy(*sort_keys)
        .drop("_origin")
    )


def top_n(
    df: DataFrame, order: SortOrder, n: int, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the first `n` rows, ordering ties by `tie_breakers` (ascending, nulls last) for a deterministic result."""
    return df.orderBy(order.sort_key, *map(asc_nulls_last, tie_breakers)).limit(n)


def rank_within(group_cols: Sequence[str], order: SortOrder) -> Column:
    """Rank each row within its group. One task sorts each group, so use `with_ranks` if groups grow with the data."""
    return F.rank().over(Window.partitionBy(*group_cols).orderBy(order.sort_key))


def top_k_with_ties(
    df: DataFrame,
    order: SortOrder,
    k: int,
    group_cols: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the rows ranked at most `k`, overall or per group, with their rank. Ties can yield more than `k` rows."""
    if group_cols:
        # Filter before casting the rank so that Spark can limit each task to its local top k before the shuffle.
        ranked_df = df.withColumn(rank, rank_within(group_cols, order)).where(
            col(rank) <= k
        )
        return ranked_df.withColumn(rank, col(rank).cast("long"))
    # The first k rows contain every qualifying value, and a value's first position among them is its rank. Tied rows
    # are never shuffled, however many there are.
    top_df = df.orderBy(order.sort_key).limit(k)
    top_values = top_df.agg(
        sort_array(collect_list(order.comparable), asc=not order.descending)
    ).scalar()
    return df.withColumn(rank, array_position(top_values, order.comparable)).where(
        col(rank) > 0
    )


def _prefix_sums_per_value(
    df: DataFrame, order: SortOrder, weight: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Per group and distinct value, sum the weight of its rows (`total_tied`) and of preceding rows (`total_ahead`).

    This is a two-level prefix sum. Tied rows are aggregated and range-partitioned, then each task computes a running
    total for its partition, offset by the totals of the preceding partitions. Spark resamples the range boundaries on
    every execution, so the partitioned data is staged to give both levels the same partitions.
    """
    value_totals_df = df.groupBy(*group_cols, order.column).agg(
        F.sum(weight).alias("total_tied")
    )
    partitioned_df = value_totals_df.repartitionByRange(*group_cols, order.sort_key)
    # The constant gives a global ranking a group key too, which avoids Spark's warning about unpartitioned windows.
    group_key = struct(lit(True).alias("all"), *group_cols)
    staged_df = stage(
        partitioned_df.withColumns(
            {"_group": group_key, "_slice": spark_partition_id()}
        ),
        "sorted_slices",
    )

    def exclusive_prefix_sum(
        partition_cols: Sequence[str], sort_key: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_key)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("total_tied").over(window) - col("total_tied")

    partition_keys = ["_group", "_slice"]
    partition_totals_df = sum_by(staged_df, partition_keys, "total_tied")
    offsets_df = partition_totals_df.select(
        *partition_keys, exclusive_prefix_sum(["_group"], "_slice").alias("_offset")
    )
    local_sums_df = staged_df.withColumn(
        "_within", exclusive_prefix_sum(partition_keys, order.sort_key)
    )
    return local_sums_df.join(offsets_df, partition_keys).withColumn(
        "total_ahead", col("_offset") + col("_within")
    )


def with_prefix_sums(
    df: DataFrame, order: SortOrder, weight: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add two sums of a non-null `weight` within each row's group: `total_ahead` and `total_tied`.

    `total_ahead` covers the strictly preceding rows, and `total_tied` covers the row and its ties. Neither a large
    group nor a large set of ties is forced through a single task. `df` is read more than once, so stage it if it is
    expensive to compute.
    """
    join_key = struct(*group_cols, order.column).alias("_position")
    totals_df = _prefix_sums_per_value(df, order, weight, group_cols).select(
        join_key, "total_ahead", "total_tied"
    )
    return lookup(df.select("*", join_key), {"_position": totals_df}).drop("_position")


def with_ranks(
    df: DataFrame, order: SortOrder, rankings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a rank column for each {rank column: group columns} entry. An empty column list gives a global rank.

    Groups can be of any size. `df` is read more than once, so stage it if it is expensive to compute.
    """
    join_keys = {
        f"_position_{name}": struct(*group_cols, order.column)
        for name, group_cols in rankings.items()
    }

    def build_rank_lookup(rank_col: str, key_col: str) -> DataFrame:
        counts_df = _prefix_sums_per_value(df, order, lit(1), rankings[rank_col])
        return counts_df.select(
            join_keys[key_col].alias(key_col), (col("total_ahead") + 1).alias(rank_col)
        )

    rank_dfs = run_concurrently(
        df.sparkSession,
        *[partial(build_rank_lookup, *pair) for pair in zip(rankings, join_keys)],
    )
    return lookup(df.withColumns(join_keys), dict(zip(join_keys, rank_dfs))).select(
        *df.columns, *rankings
    )

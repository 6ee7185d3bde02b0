"""Deduplication, upsert and SCD Type 2 operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillframe.operators.joins import lookup


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the greatest `order` values per key. Columns in `summed` are summed over the key's rows."""
    other_cols = [name for name in df.columns if name not in (*keys, *order, *summed)]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_latest"),
        *[F.sum(name).alias(name) for name in summed]
    )
    return aggregated_df.select(*keys, "_latest.*", *summed).select(*df.columns)


def flag_first(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[Column | str],
    flag_col: str,
    partition_col: str | None = None,
) -> DataFrame:
    """Add a boolean column that is true only for the first row of each key, ordered by `sort_keys`.

    Rows are ranked within their input partition first, and only each partition's first row is ranked globally. No task
    therefore sorts all rows of a hot key, even if they are identical. For rows that were filtered from a larger table
    and stored together, `partition_col` can name a column holding their original partition ID.
    """

    def is_first_in(bucket: Column) -> Column:
        return (
            row_number().over(Window.partitionBy(*keys, bucket).orderBy(*sort_keys))
            == 1
        )

    partition_id = col(partition_col) if partition_col else spark_partition_id()
    locally_flagged_df = df.withColumn("_heat", partition_id).withColumn(
        flag_col, is_first_in(col("_heat"))
    )
    global_bucket = when(col(flag_col), -1).otherwise(col("_heat"))
    return locally_flagged_df.withColumn(
        flag_col, col(flag_col) & is_first_in(global_bucket)
    ).drop("_heat")


def flag_existing(
    df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    *,
    unique: bool = False
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `target_df`. Keys containing a null never match.

    `target_df` is first semi-joined to the keys of `df`, so a small `df` costs one scan of the target and no shuffle.
    Set `unique` if keys are unique on both sides to skip deduplication and hot key detection.
    """

    def select_keys(input_df: DataFrame) -> DataFrame:
        return input_df.select(*keys) if unique else input_df.select(*keys).distinct()

    matched_keys = select_keys(
        lookup(
            target_df.select(*keys),
            {tuple(keys): select_keys(df)},
            "left_semi",
            unique=unique,
        )
    )
    flagged_df = lookup(
        df,
        {tuple(keys): matched_keys.withColumn(flag_col, lit(True))},
        "left",
        unique=unique,
    )
    return flagged_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    *,
    unique: bool = False
) -> DataFrame:
    """Upsert one change per key into a table, adding an `action` column: 'updated', 'inserted' or 'kept'.

    A change replaces all target rows with its key and overwrites every column, even with nulls. Set `unique` if keys
    are also unique in `target_df` to skip hot key detection.
    """
    unchanged_df = lookup(
        target_df, {tuple(keys): changes_df.select(*keys)}, "left_anti", unique=unique
    )
    action = when(col("_existed"), "updated").otherwise("inserted")
    flagged_df = flag_existing(changes_df, target_df, keys, "_existed", unique=unique)
    upserted_df = flagged_df.select(*target_df.columns, action.alias("action"))
    return unchanged_df.select(
        *target_df.columns, lit("kept").alias("action")
    ).unionByName(upserted_df)


def build_scd2_versions(snapshots_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 history from one row per key and `valid_from`, adding `version_no` and an exclusive `valid_to`.

    A null `valid_from` sorts first. A row with the same attributes as the previous one does not start a new version.
    """
    attributes = [
        name for name in snapshots_df.columns if name not in (*keys, "valid_from")
    ]
    window = Window.partitionBy(*keys).orderBy(asc_nulls_first("valid_from"))
    state = struct(*attributes)
    changes_df = snapshots_df.withColumn(
        "_changed", ~state.eqNullSafe(lag(state).over(window))
    ).where("_changed")
    version_no = row_number().over(window)
    valid_to = lead("valid_from").over(window)
    return changes_df.select(
        *keys,
        version_no.alias("version_no"),
        *attributes,
        "valid_from",
        valid_to.alias("valid_to")
    )

"""Validate incoming rows before they are loaded into a table.

A validated DataFrame preserves every input row and column, so rejected rows can be quarantined unchanged. It adds:

- `bad_columns`, the comma-separated names of the columns that fail casting or exceed their size limit, or null;
- `reason`, the rejection reason, or null if the row is accepted.

Cast values are not included, as that would double the row width in every shuffle. `get_accepted_rows` applies the casts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when
from pyspark.sql.types import DataType, StringType

from tillframe.functions.text import try_cast_text, empty_to_null, is_blank
from tillframe.operators.joins import lookup
from tillframe.operators.merging import flag_existing, flag_first
from tillframe.quality import rules
from tillframe.sources.scratch import Materializer
from tillframe.sources.specs import TableSpec
from tillframe.sources.table_set import TableSet

DUPLICATE_KEY = "duplicate_key"
DUPLICATE_FLAG = "_repeated"


def _cast_column(
    spec: TableSpec, column: str, source_type: DataType
) -> tuple[Column, Column]:
    """Return the value cast to its declared type (null if invalid) and whether a source value was present."""
    raw_value = col(column)
    declared_type = spec.columns[column]
    if isinstance(declared_type, StringType):
        value = empty_to_null(raw_value)
        is_present = raw_value != ""
    elif isinstance(source_type, StringType):
        value = try_cast_text(raw_value, declared_type)
        is_present = ~is_blank(raw_value)
    else:
        value = raw_value.try_cast(declared_type)
        is_present = raw_value.isNotNull()
    if column in spec.max_size:
        value = when(
            rules.size_of(value, declared_type) <= spec.max_size[column], value
        )
    return value, is_present


def cast_columns(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Return expressions that cast each column to its declared type. Empty strings and invalid values become null."""
    return {
        column: _cast_column(spec, column, df.schema[column].dataType)[0]
        for column in spec.columns
    }


def validate_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate data types and size limits only."""
    casts = {
        column: _cast_column(spec, column, df.schema[column].dataType)
        for column in spec.columns
    }
    bad_column_names = [
        when(is_present & value.isNull(), column)
        for column, (value, is_present) in casts.items()
    ]
    flagged_df = df.withColumn(
        "bad_columns", empty_to_null(concat_ws(",", *bad_column_names))
    )
    return flagged_df.withColumn(
        "reason", when(col("bad_columns").isNotNull(), "bad_value")
    )


def validate(df: DataFrame, spec: TableSpec, parents: TableSet) -> DataFrame:
    """Apply the row-level rules. `reason` is the first that fails, in order: bad_value, domain, null_key, orphan.

    Key columns must already have their declared types. Other columns may be strings.
    """
    schema_validated_df = validate_schema(df, spec)
    reason = (
        when(col("reason").isNotNull(), col("reason"))
        .when(
            rules.any_of(
                *[rules.is_out_of_domain(spec, column) for column in spec.allowed]
            ),
            "domain",
        )
        .when(rules.has_null(*spec.primary_key), "null_key")
        .when(rules.any_of(*map(rules.is_orphan, spec.foreign_keys)), "orphan")
    )
    return (
        rules.join_parent_tables(schema_validated_df, spec, parents)
        .withColumn("reason", reason)
        .select(*schema_validated_df.columns)
    )


def _reject_where(validated_df: DataFrame, condition: Column, reason: str) -> DataFrame:
    return validated_df.withColumn(
        "reason", coalesce("reason", when(condition, reason))
    )


def reject_existing_keys(
    validated_df: DataFrame, spec: TableSpec, target_df: DataFrame
) -> DataFrame:
    """Reject accepted rows whose primary key already exists in the target table."""
    flagged_df = flag_existing(validated_df, target_df, spec.primary_key, "_stored")
    return _reject_where(flagged_df, col("_stored"), DUPLICATE_KEY).drop("_stored")


def find_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the duplicate primary keys, flagged with `DUPLICATE_FLAG`. Keys that contain a null are ignored."""
    key_columns = spec.primary_key
    key_counts_df = (
        df.where(~rules.has_null(*key_columns)).groupBy(*key_columns).count()
    )
    return key_counts_df.where(col("count") > 1).select(
        *key_columns, lit(True).alias(DUPLICATE_FLAG)
    )


def reject_duplicate_keys(
    validated_df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[Column | str],
    keep: Materializer,
    duplicate_keys_df: DataFrame | None = None,
    origin: str | None = None,
) -> DataFrame:
    """Deduplicate accepted rows by primary key, rejecting all but the first according to `order_by`.

    Duplicates are detected from the key columns alone, so full rows are shuffled and sorted only for duplicate keys.
    Pass `duplicate_keys_df` if both the rows and their `find_duplicate_keys` result are already materialized. For
    `origin`, see `flag_first`.
    """
    key_columns = spec.primary_key
    if duplicate_keys_df is None:
        validated_df = keep(validated_df)
        duplicate_keys_df = keep(
            find_duplicate_keys(validated_df.where(col("reason").isNull()), spec)
        )
    joined_df = lookup(validated_df, {key_columns: duplicate_keys_df}, "left")
    flagged_df = flag_first(
        joined_df.where(DUPLICATE_FLAG),
        [*key_columns, "reason"],
        order_by,
        "_first",
        origin,
    )
    resolved_df = _reject_where(flagged_df, ~col("_first"), DUPLICATE_KEY).select(
        *validated_df.columns
    )
    return (
        joined_df.where(col(DUPLICATE_FLAG).isNull())
        .select(*validated_df.columns)
        .union(resolved_df)
    )


def get_accepted_rows(
    validated_df: DataFrame, spec: TableSpec, *extra_columns: str
) -> DataFrame:
    """Return the accepted rows cast to the table's schema, with any `extra_columns` of the input selected first."""
    accepted_df = validated_df.where(col("reason").isNull())
    return accepted_df.withColumns(cast_columns(validated_df, spec)).select(
        *extra_columns, *spec.columns
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their original values, plus `bad_columns` and `reason`."""
    return validated_df.where(col("reason").isNotNull())

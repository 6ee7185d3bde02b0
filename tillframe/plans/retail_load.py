"""Load the five retail tables, enforcing their declared constraints."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tillframe.concurrency import run_concurrently
from tillframe.operators.joins import lookup
from tillframe.operators.totals import union_all
from tillframe.plans.run import RunSignature, build_run_signature
from tillframe.quality import validation
from tillframe.retail.tables import RetailTables
from tillframe.sources.catalog import writing_unsorted
from tillframe.sources.parquet import append_rows, create_empty_table, read_table
from tillframe.sources.scratch import (
    Materializer,
    resolve_output_dir,
    partitioned_staging,
    temporary_staging,
)
from tillframe.sources.specs import (
    CUSTOMERS,
    MANAGERS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    RETAIL_TABLES,
    TableSpec,
)
from tillframe.sources.versions import Version, VersionedOutput

# Helper columns: whether a row passes all rules and has a unique key, and the ID of the partition it was validated in.
CLEAN, CHECKED_IN = "is_clean", "checked_in"


def quarantine_table_name(spec: TableSpec) -> str:
    """Return the name of the quarantine table that holds a table's rejected rows."""
    return f"{spec.name}_rejected"


def row_count_metadata_key(spec: TableSpec) -> str:
    """Return the version metadata key that stores a table's row count."""
    return f"{spec.name}_rows"


def get_loaded_row_count(version: Version, spec: TableSpec) -> int:
    """Return a loaded table's row count from the version metadata, counting the table only if none was recorded."""
    recorded_count = version.notes.get(row_count_metadata_key(spec))
    return (
        read_table(version.spark, version.path, spec).count()
        if recorded_count is None
        else recorded_count
    )


def validate_rows(
    rows: DataFrame,
    spec: TableSpec,
    parents: RetailTables,
    keep: Materializer,
    materialize_partitioned: Materializer | None = None,
) -> DataFrame:
    """Validate rows against all of the table's constraints, including primary key uniqueness.

    `materialize_partitioned` stages the validated rows partitioned by `CLEAN`, so that partition pruning skips the
    clean rows when resolving duplicate keys and selecting rejected rows.
    """
    duplicate_keys_df = keep(validation.find_duplicate_keys(rows, spec))
    validated_df = validation.validate(
        lookup(rows, {spec.primary_key: duplicate_keys_df}, "left"), spec, parents
    )
    is_clean = col("reason").isNull() & col(validation.DUPLICATE_FLAG).isNull()
    flagged_df = validated_df.withColumns(
        {CHECKED_IN: spark_partition_id(), CLEAN: is_clean}
    ).drop(validation.DUPLICATE_FLAG)
    staged_df = (materialize_partitioned or keep)(flagged_df)
    if duplicate_keys_df.isEmpty():
        return staged_df.drop(CHECKED_IN, CLEAN)

    # Break ties between duplicates by column values only, so that deduplication is deterministic across runs.
    sort_order = [
        value.asc_nulls_last() for value in validation.cast_columns(rows, spec).values()
    ]
    invalid_or_duplicate_df = staged_df.where(~col(CLEAN))
    resolved_df = validation.reject_duplicate_keys(
        invalid_or_duplicate_df,
        spec,
        sort_order,
        keep,
        duplicate_keys_df,
        origin=CHECKED_IN,
    )
    return staged_df.where(CLEAN).union(resolved_df).drop(CHECKED_IN, CLEAN)


def _load_table(source_df: DataFrame, spec: TableSpec, version: Version) -> None:
    """Create and load one table. Parent tables must be loaded first, so that their rejections cascade to its rows."""
    spark = version.spark
    staging_name = f"load_{spec.name}"
    create_empty_table(spark, version.path, spec)
    with temporary_staging(spark, staging_name) as materialize, partitioned_staging(
        spark, staging_name, CLEAN
    ) as materialize_partitioned:
        validated_df = validate_rows(
            source_df,
            spec,
            RetailTables.read(spark, version.path),
            materialize,
            materialize_partitioned,
        )
        observation = Observation()
        accepted_df = validation.get_accepted_rows(validated_df, spec).observe(
            observation, count("*").alias("rows")
        )
        run_concurrently(
            spark,
            lambda: append_rows(accepted_df, version.path, spec),
            lambda: version.write(
                quarantine_table_name(spec), validation.get_rejected_rows(validated_df)
            ),
        )
    version.notes[row_count_metadata_key(spec)] = observation.get["rows"]


def load_tables(
    extracts: RetailTables, output: VersionedOutput, stamp: RunSignature
) -> Version:
    """Load all five tables in dependency order and publish them atomically with their quarantine tables.

    The load is skipped if the current version has the same run signature. The path of the returned version can be
    used as the data directory of any retail analysis.
    """
    if current_version := output.current(stamp=stamp):
        return current_version
    with output.new_version(stamp=stamp) as version, writing_unsorted(output.spark):

        def load_in_order(*specs: TableSpec) -> None:
            for spec in specs:
                _load_table(extracts[spec.name], spec, version)

        dependency_chains = [(MANAGERS, CUSTOMERS), (PRODUCTS,), (ORDER_HEADERS,)]
        run_concurrently(
            output.spark,
            *[partial(load_in_order, *chain) for chain in dependency_chains],
        )
        load_in_order(ORDER_LINES)
    return version


def summarise_load_outcomes(version: Version) -> DataFrame:
    """Count each table's loaded rows, and its rejected rows by reason."""
    outcome_dfs = []
    for spec in RETAIL_TABLES:
        table_name = lit(spec.name).alias("table_name")
        loaded_df = read_table(version.spark, version.path, spec)
        outcome_dfs.append(loaded_df.select(table_name, lit("loaded").alias("outcome")))
        outcome_dfs.append(
            version.read(quarantine_table_name(spec)).select(
                table_name, col("reason").alias("outcome")
            )
        )
    return (
        union_all(outcome_dfs)
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("row_count"))
    )


def retail_schema_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and load the five retail tables, quarantine invalid rows, and return row counts by outcome."""
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "retail_load")
    )
    signature = build_run_signature(spark, data_dir, RETAIL_TABLES)
    return summarise_load_outcomes(
        load_tables(RetailTables.read(spark, data_dir), output, signature)
    )

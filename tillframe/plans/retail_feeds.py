"""Load the retail tables and apply all three CDC feeds in a single run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillframe.concurrency import run_concurrently
from tillframe.functions.arithmetic import cast_decimals_to_double
from tillframe.operators.merging import get_latest_per_key, upsert
from tillframe.operators.totals import union_all
from tillframe.plans.retail_load import (
    validate_rows,
    load_tables,
    quarantine_table_name,
)
from tillframe.plans.run import build_run_signature
from tillframe.quality import validation
from tillframe.retail.tables import RetailTables
from tillframe.sources import specs
from tillframe.sources.parquet import read_table
from tillframe.sources.scratch import (
    Materializer,
    resolve_output_dir,
    temporary_staging,
)
from tillframe.sources.specs import (
    CDC_ORDER_COLUMNS,
    ORDER_LINES,
    RETAIL_TABLES,
    TableSpec,
)
from tillframe.sources.versions import Version, VersionedOutput

FEEDS = {
    specs.CUSTOMERS: specs.CUSTOMER_FEED,
    specs.ORDER_HEADERS: specs.ORDER_STATUS_FEED,
    ORDER_LINES: specs.ORDER_LINE_FEED,
}


def _update_table(
    spec: TableSpec, data_dir: str, loaded: Version, final: Version, keep: Materializer
) -> None:
    """Write one final table, with an `origin` column, and its quarantine tables. Parent tables must be written first."""
    parents = RetailTables.read(final.spark, final.path)
    table_df = read_table(loaded.spark, loaded.path, spec).withColumn(
        "origin", lit("loaded")
    )
    quarantines = {spec: loaded.read(quarantine_table_name(spec))}

    if spec is ORDER_LINES:
        is_orphan = col("reason") == "orphan"
        retried_df = validate_rows(
            quarantines[spec].where(is_orphan).select(*spec.columns),
            spec,
            parents,
            keep,
        )
        table_df = table_df.unionByName(
            keep(validation.get_accepted_rows(retried_df, spec)).withColumn(
                "origin", lit("recovered")
            )
        )
        quarantines[spec] = (
            quarantines[spec]
            .where(~is_orphan)
            .unionByName(validation.get_rejected_rows(retried_df))
        )

    if feed := FEEDS.get(spec):
        validated_df = keep(
            validation.validate(
                read_table(final.spark, data_dir, feed), spec, parents
            ).distinct()
        )
        accepted_df = validation.get_accepted_rows(
            validated_df, spec, *CDC_ORDER_COLUMNS
        )
        changes_df = keep(
            get_latest_per_key(accepted_df, spec.primary_key, CDC_ORDER_COLUMNS)
        )
        # Target keys are unique: the load and the orphan retry have already rejected duplicates.
        merged_df = upsert(
            table_df,
            changes_df.withColumn("origin", lit(None)),
            spec.primary_key,
            unique=True,
        )
        table_df = merged_df.withColumn("origin", coalesce("origin", "action")).drop(
            "action"
        )
        quarantines[feed] = validation.get_rejected_rows(validated_df)

    tables = {spec.name: table_df} | {
        quarantine_table_name(source): rejected_df
        for source, rejected_df in quarantines.items()
    }
    run_concurrently(
        final.spark, *[partial(final.write, name, df) for name, df in tables.items()]
    )


def retail_feed_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five retail tables, upsert all three feeds into them, and count each table's rows by origin.

    Customers and orders are updated first, so that order lines quarantined as orphans can be recovered before the
    order line feed is merged. Foreign keys are validated against the already merged parent tables. The final tables
    and quarantine tables are published atomically. Steps already completed for the same input files are skipped.
    """
    output_dir = resolve_output_dir(spark, output_dir, "retail_feeds")
    output = VersionedOutput(spark, f"{output_dir}/tables")
    signature = build_run_signature(spark, data_dir, [*RETAIL_TABLES, *FEEDS.values()])
    if not (final_version := output.current(stamp=signature)):
        load_output = VersionedOutput(spark, f"{output_dir}/load")
        loaded_version = load_tables(
            RetailTables.read(spark, data_dir),
            load_output,
            build_run_signature(spark, data_dir, RETAIL_TABLES),
        )
        with output.new_version(stamp=signature) as final_version, temporary_staging(
            spark, "retail_feeds"
        ) as materialize:
            update = partial(
                _update_table,
                data_dir=data_dir,
                loaded=loaded_version,
                final=final_version,
                keep=materialize,
            )
            run_concurrently(
                spark,
                *[
                    partial(update, spec)
                    for spec in RETAIL_TABLES
                    if not spec.foreign_keys
                ],
            )
            update(specs.CUSTOMERS)
            update(ORDER_LINES)

    combined_df = union_all(
        final_version.read(spec.name).withColumn("table_name", lit(spec.name))
        for spec in RETAIL_TABLES
    )
    aggregations = [
        count("*").alias("row_count"),
        F.sum("line_sales").alias("total_sales"),
    ]
    return cast_decimals_to_double(
        combined_df.groupBy("table_name", "origin").agg(*aggregations)
    )

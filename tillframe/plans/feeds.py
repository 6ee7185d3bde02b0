"""Jobs that apply change data capture (CDC) feeds to the retail tables.

Each record contains a full row, and duplicate deliveries of a record are deduplicated. Every job publishes its result
together with a `rejected` table, which holds the invalid records as received and the rejection reason.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillframe.concurrency import run_concurrently
from tillframe.functions.arithmetic import cast_decimals_to_double
from tillframe.operators.merging import get_latest_per_key, upsert, build_scd2_versions
from tillframe.operators.totals import union_all
from tillframe.quality import validation
from tillframe.retail.returns import restated_returns
from tillframe.retail.tables import RetailTables
from tillframe.sources.parquet import append_rows, read_table
from tillframe.sources.scratch import resolve_output_dir, temporary_staging
from tillframe.sources.specs import (
    CDC_ORDER_COLUMNS,
    CUSTOMER_FEED,
    CUSTOMERS,
    CDC_METADATA_COLUMNS,
    ORDER_HEADERS,
    ORDER_LINE_FEED,
    ORDER_LINES,
    ORDER_STATUS_FEED,
    TableSpec,
)
from tillframe.sources.versions import Version, VersionedOutput

REJECTED = "rejected"


@contextmanager
def merged_version(
    tables: RetailTables, spec: TableSpec, records: DataFrame, output: VersionedOutput
) -> Iterator[Version]:
    """Upsert feed records into a table, applying the latest valid change for each key.

    Yields the uncommitted version, which holds the merged table with an `action` column, so that the caller can add
    derived tables. All tables are published atomically when the block exits.
    """
    with output.new_version() as version:
        with temporary_staging(output.spark, f"merge_{spec.name}") as stage_temp:
            validated_df = stage_temp(
                validation.validate(records, spec, tables).distinct()
            )

            def write_merged_table() -> None:
                accepted_df = validation.get_accepted_rows(
                    validated_df, spec, *CDC_ORDER_COLUMNS
                )
                changes_df = stage_temp(
                    get_latest_per_key(accepted_df, spec.primary_key, CDC_ORDER_COLUMNS)
                )
                version.write(
                    spec.name, upsert(tables[spec.name], changes_df, spec.primary_key)
                )

            run_concurrently(
                output.spark,
                write_merged_table,
                lambda: version.write(
                    REJECTED, validation.get_rejected_rows(validated_df)
                ),
            )
        yield version


def order_line_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected lines into the order lines table, and return the merged table."""
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "order_line_upsert")
    )
    records = read_table(spark, data_dir, ORDER_LINE_FEED)
    with merged_version(
        RetailTables.read(spark, data_dir), ORDER_LINES, records, output
    ) as version:
        return version.read(ORDER_LINES.name)


def customer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed customers into the customer table, and return the merged table."""
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "customer_upsert")
    )
    records = read_table(spark, data_dir, CUSTOMER_FEED)
    with merged_version(
        RetailTables.read(spark, data_dir), CUSTOMERS, records, output
    ) as version:
        return version.read(CUSTOMERS.name)


def returned_sales_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving status changes into the order headers, and restate each month's returned sales."""
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "returned_sales_restatement")
    )
    tables = RetailTables.read(spark, data_dir)
    with merged_version(
        tables, ORDER_HEADERS, read_table(spark, data_dir, ORDER_STATUS_FEED), output
    ) as version:
        restated_df = restated_returns(tables, version.read(ORDER_HEADERS.name))
        return version.write("restated_returns", cast_decimals_to_double(restated_df))


def insert_records(
    tables: RetailTables, spec: TableSpec, records: DataFrame, output: VersionedOutput
) -> Version:
    """Publish a copy of a table with feed records appended, along with the outcome of each record.

    Existing keys are left unchanged. If several valid records share a new key, the one with the lowest `record_id` is
    inserted.
    """
    target_df = tables[spec.name]
    with output.new_version() as version, temporary_staging(
        output.spark, f"insert_{spec.name}"
    ) as stage_temp:
        validated_df, _ = run_concurrently(
            output.spark,
            lambda: stage_temp(validation.validate(records, spec, tables).distinct()),
            lambda: version.write(spec.name, target_df),
        )
        conflicts_flagged_df = validation.reject_existing_keys(
            validated_df, spec, target_df
        )
        checked_df = validation.reject_duplicate_keys(
            conflicts_flagged_df, spec, ["record_id"], stage_temp
        )
        outcome = coalesce("reason", lit("inserted")).alias("outcome")
        run_concurrently(
            output.spark,
            lambda: append_rows(
                validation.get_accepted_rows(checked_df, spec), version.path, spec
            ),
            lambda: version.write(REJECTED, validation.get_rejected_rows(checked_df)),
            lambda: version.write(
                "outcomes", checked_df.select("record_id", *spec.primary_key, outcome)
            ),
        )
    return version


def order_line_feed_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert feed records into a copy of the order lines table, and return 'inserted' or a reason per record."""
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "order_line_insert")
    )
    records = read_table(spark, data_dir, ORDER_LINE_FEED)
    return insert_records(
        RetailTables.read(spark, data_dir), ORDER_LINES, records, output
    ).read("outcomes")


def customer_feed_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert feed records into a copy of the customer table, and return 'inserted' or a reason per record."""
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "customer_insert")
    )
    records = read_table(spark, data_dir, CUSTOMER_FEED)
    return insert_records(
        RetailTables.read(spark, data_dir), CUSTOMERS, records, output
    ).read("outcomes")


def order_header_feed_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert feed records into a copy of the order headers table, and return 'inserted' or a reason per record."""
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "order_header_insert")
    )
    records = read_table(spark, data_dir, ORDER_STATUS_FEED)
    return insert_records(
        RetailTables.read(spark, data_dir), ORDER_HEADERS, records, output
    ).read("outcomes")


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 customer history, with the validity dates of each version.

    An existing customer row becomes the first version, with a null `valid_from`. The latest valid change of each day
    starts a new version, unless its attributes are unchanged.
    """
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "customer_history")
    )
    tables = RetailTables.read(spark, data_dir)
    primary_key = CUSTOMERS.primary_key
    with temporary_staging(spark, "customer_history") as stage_temp:
        validated_df = stage_temp(
            validation.validate(
                read_table(spark, data_dir, CUSTOMER_FEED), CUSTOMERS, tables
            ).distinct()
        )
        changes_df = validation.get_accepted_rows(
            validated_df, CUSTOMERS, *CDC_ORDER_COLUMNS
        )
        dated_df = changes_df.withColumn("valid_from", col("changed_at").cast("date"))
        daily_df = get_latest_per_key(
            dated_df, [*primary_key, "valid_from"], CDC_ORDER_COLUMNS
        ).drop(*CDC_ORDER_COLUMNS)
        history_df = build_scd2_versions(
            union_all([tables.customers, daily_df]), primary_key
        )
        version = output.publish(
            {
                "customer_history": history_df,
                REJECTED: validation.get_rejected_rows(validated_df),
            }
        )
    return version.read("customer_history")


def conform_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the order line feed's string columns to the declared schema, and list each record's invalid columns.

    Writes valid records to `converted` and the rest to `rejected`. Returns all records, with invalid values as null.
    """
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "conform_types")
    )
    with temporary_staging(spark, "conform_order_lines") as stage_temp:
        validated_df = stage_temp(
            validation.validate_schema(
                read_table(spark, data_dir, ORDER_LINE_FEED).distinct(), ORDER_LINES
            )
        )
        accepted_df = validation.get_accepted_rows(
            validated_df, ORDER_LINES, *CDC_METADATA_COLUMNS
        )
        version = output.publish(
            {
                "converted": accepted_df,
                REJECTED: validation.get_rejected_rows(validated_df),
            }
        )
    rejected_df = version.read(REJECTED)
    partially_cast_df = rejected_df.withColumns(
        validation.cast_columns(rejected_df, ORDER_LINES)
    )
    value_cols = [
        name for name in ORDER_LINES.columns if name not in ORDER_LINES.primary_key
    ]
    return union_all([version.read("converted"), partially_cast_df]).select(
        "record_id", *value_cols, "bad_columns"
    )

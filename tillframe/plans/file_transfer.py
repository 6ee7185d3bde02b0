"""CSV export and import of the retail tables, with control totals for reconciliation."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, posexplode
from pyspark.sql.types import DataType, DecimalType, StringType

from tillframe.concurrency import run_concurrently
from tillframe.functions.arithmetic import null_to_zero, sum_if, cast_decimals_to_double
from tillframe.functions.text import empty_to_null
from tillframe.operators.totals import union_all
from tillframe.retail.tables import RetailTables
from tillframe.sources.delimited import read_csv, write_csv
from tillframe.sources.scratch import resolve_output_dir
from tillframe.sources.specs import RETAIL_TABLES
from tillframe.sources.versions import Version, VersionedOutput

# Wide enough for every decimal column of the retail tables.
AMOUNT_TYPE = "decimal(18,6)"


def export_tables(tables: RetailTables, output: VersionedOutput) -> Version:
    """Write the tables as CSV to a new output version, one directory per table."""
    with output.new_version() as version:
        export_tasks = [
            partial(write_csv, tables[spec.name], f"{version.path}/{spec.name}")
            for spec in RETAIL_TABLES
        ]
        run_concurrently(output.spark, *export_tasks)
    return version


def import_tables(
    csv_dir: str, output: VersionedOutput, line_separator: str = "\n"
) -> Version:
    """Import five CSV directories, named after the tables, as typed tables. Only data types are enforced."""
    tables = {
        spec.name: read_csv(
            output.spark, f"{csv_dir}/{spec.name}", spec, line_separator
        )
        for spec in RETAIL_TABLES
    }
    return output.publish(tables)


def _count_values(df: DataFrame) -> DataFrame:
    """Count occurrences of each `value` per column `position`. Zero-count placeholders preserve empty columns."""
    string_values = array(
        *[empty_to_null(col(column).cast("string")) for column in df.columns]
    )
    exploded_df = df.select(posexplode(string_values).alias("position", "value"))
    positions_df = df.sparkSession.range(len(df.columns), numPartitions=1)
    placeholders_df = positions_df.select(
        col("id").cast("int").alias("position"), lit(0).alias("count")
    )
    return union_all(
        [exploded_df.groupBy("position", "value").count(), placeholders_df]
    )


def compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    """Compute per-column row, null and exact distinct counts, plus total string bytes or the sum of decimals.

    Empty strings count as null, since CSV does not distinguish the two.
    """
    position = col("position")
    value = col("value")
    count = col("count")

    def has_type(data_type: type[DataType]) -> Column:
        return lit([isinstance(field.dataType, data_type) for field in df.schema])[
            position
        ]

    group_columns = [
        lit(name).alias("table_name"),
        lit(df.columns)[position].alias("column_name"),
    ]
    return (
        _count_values(df)
        .groupBy(*group_columns)
        .agg(
            F.sum(count).alias("row_count"),
            null_to_zero(sum_if(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            sum_if(has_type(StringType), octet_length(value) * count).alias(
                "text_bytes"
            ),
            sum_if(has_type(DecimalType), value.try_cast(AMOUNT_TYPE) * count).alias(
                "value_sum"
            ),
        )
    )


def _compute_all_control_totals(tables: RetailTables) -> DataFrame:
    return cast_decimals_to_double(
        union_all(
            compute_control_totals(spec.name, tables[spec.name])
            for spec in RETAIL_TABLES
        )
    )


def export_retail_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the five retail tables to CSV and return the control totals an import must match."""
    tables = RetailTables.read(spark, data_dir)
    export_tables(
        tables,
        VersionedOutput(spark, resolve_output_dir(spark, output_dir, "retail_export")),
    )
    return _compute_all_control_totals(tables)


def import_retail_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    windows_line_ends: bool = False,
) -> DataFrame:
    """Import the five retail tables from CSV directories and return their control totals."""
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "retail_import")
    )
    version = import_tables(csv_dir, output, "\r\n" if windows_line_ends else "\n")
    return _compute_all_control_totals(RetailTables.read(spark, version.path))

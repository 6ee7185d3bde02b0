"""Parquet table I/O. A data directory stores each table as a file or directory named `<table>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tillframe.sources.specs import TableSpec


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, spec.name))


def list_files(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return the `path`, `length` and `modificationTime` of every file in the tables, without opening the files."""
    paths = [table_path(data_dir, spec.name) for spec in specs]
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .drop("content")
    )


def fingerprint_tables(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec]
) -> int | None:
    """Return a hash of the tables' file metadata that changes when a file is added, removed or rewritten."""
    hashes = list_files(spark, data_dir, specs).select(
        xxhash64("path", "length", "modificationTime").alias("hash")
    )
    return (
        hashes.coalesce(spark.sparkContext.defaultParallelism)
        .agg(bit_xor("hash"))
        .first()[0]
    )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write to a path that must not exist yet, and return a DataFrame backed by the written files."""
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_empty_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> None:
    """Create an empty table with the spec's schema. Fail if the table already exists."""
    columns = [
        lit(None).cast(data_type).alias(name)
        for name, data_type in spec.columns.items()
    ]
    spark.range(0).select(*columns).write.mode("errorifexists").parquet(
        table_path(data_dir, spec.name)
    )


def append_rows(frame: DataFrame, data_dir: str, spec: TableSpec) -> None:
    """Append rows to a table. Columns are matched by name and must be compatible with the declared types."""
    frame.to(spec.schema).write.mode("append").parquet(table_path(data_dir, spec.name))

"""Helpers for managing tables in the Spark catalog.

All tables are external and use dedicated directories, so replacing or dropping a table never deletes data files.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from tillframe.sources.files import OwnedFolder
from tillframe.sources.scratch import create_scratch_folder
from tillframe.sources.specs import TableSpec

logger = logging.getLogger(__name__)

# Maximum concurrent partition writers per task. Beyond this, Spark falls back to sorting the remaining rows.
MAX_OPEN_PARTITIONS = 64


class TableExistsError(ValueError):
    """Raised when a table already exists and the caller did not ask to replace it."""


def generate_table_name(prefix: str) -> str:
    """Return a unique table name made of `prefix` and a random suffix."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _require_table_absent(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        raise TableExistsError(f"table {name} already exists")


def _require_external_table(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is not an external table")


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(
        "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
        {"old": old, "new": new},
    )


def _swap_table(spark: SparkSession, name: str, successor: str) -> None:
    """Replace table `name` with `successor`. The old table is dropped last, and is restored if the rename fails."""
    backup_name = generate_table_name(f"{name}_replaced")
    _rename(spark, name, backup_name)
    try:
        _rename(spark, successor, name)
    except BaseException:
        _rename(spark, backup_name, name)
        raise
    drop_table(spark, backup_name)


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so tasks need not buffer and sort their rows by partition."""
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, max(int(previous_value), MAX_OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def create_table(
    spark: SparkSession, name: str, spec: TableSpec, parent_dir: str
) -> DataFrame:
    """Create an empty table with the spec's schema in a new directory under `parent_dir`."""
    _require_table_absent(spark, name)
    return spark.catalog.createTable(
        name, OwnedFolder(spark, parent_dir, name).uri, "parquet", spec.schema
    )


def insert_into(frame: DataFrame, name: str) -> DataFrame:
    """Append rows to a table, matching columns by name, and return the table."""
    spark = frame.sparkSession
    frame.select(*spark.table(name).columns).write.insertInto(name)
    return spark.table(name)


def create_table_as(
    frame: DataFrame,
    name: str,
    parent_dir: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> DataFrame:
    """Save a snapshot of a DataFrame as a table in a new directory under `parent_dir`, and return the table.

    A replacement is swapped in only after it is fully written, so a failure leaves the old table intact. If the
    process is killed during the swap, the old table remains as `<name>_replaced_<suffix>`.
    """
    spark = frame.sparkSession
    is_replacing = replace and spark.catalog.tableExists(name)
    if is_replacing:
        _require_external_table(spark, name)
    else:
        _require_table_absent(spark, name)
    output_name = generate_table_name(name) if is_replacing else name
    path = OwnedFolder(spark, parent_dir, name).uri
    with writing_unsorted(spark) if partition_by else nullcontext():
        frame.write.saveAsTable(
            output_name, format="parquet", partitionBy=list(partition_by), path=path
        )
    if is_replacing:
        _swap_table(spark, name, output_name)
    logger.info("saved table %s at %s", name, path)
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table, keeping its files. Managed tables are rejected because Spark would delete their data."""
    _require_external_table(spark, name)
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


@contextmanager
def temporary_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage a DataFrame as a table, then drop the table and delete its files when the context exits.

    Any DataFrame derived from the table must be written before the context exits.
    """
    spark = frame.sparkSession
    name = generate_table_name(purpose)
    folder = create_scratch_folder(spark, purpose)
    try:
        yield create_table_as(frame, name, folder.path)
    finally:
        if spark.catalog.tableExists(name):
            drop_table(spark, name)
        folder.remove()

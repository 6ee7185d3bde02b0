"""Helpers for reading tables as streams and starting streaming queries."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillframe.sources.files import is_file, list_names
from tillframe.sources.parquet import (
    fingerprint_tables,
    list_files,
    read_table,
    table_path,
)
from tillframe.sources.specs import TableSpec
from tillframe.sources.versions import VersionedOutput

REPLAY_BATCHES = 3
# Maximum input size per micro-batch, exceeded only when a single file is larger.
MAX_BATCH_BYTES = 64 << 30
REPLAY, CHECKPOINT = "replay", "checkpoint"


def read_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in a table's directory, using the declared schema."""
    reader = spark.readStream.schema(spec.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(table_path(data_dir, spec.name))


def _split_into_files(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    landing: VersionedOutput,
    parts: int,
) -> str:
    """Copy a table into multiple files and return their data directory. Restarts reuse the copy for stable input."""
    fingerprint = fingerprint_tables(spark, data_dir, [spec])
    version = landing.current()
    if version is None:
        df = read_table(spark, data_dir, spec)
        with landing.new_version(source=fingerprint) as version:
            writer = df.write.option("maxRecordsPerFile", ceil(df.count() / parts))
            writer.parquet(table_path(version.path, spec.name))
    elif version.notes["source"] != fingerprint:
        raise ValueError(
            f"{spec.name} changed after it was streamed; deliver new rows as files in a folder instead"
        )
    return version.path


def replay(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    output_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream a stored table in about `num_batches` micro-batches to backfill the job that writes to `output_dir`.

    Large tables use more batches to stay within `MAX_BATCH_BYTES`. A directory is read in place, and the next run picks
    up any new files. One file cannot span batches, so a single-file table is first split into multiple files.
    """
    if is_file(spark, table_path(data_dir, spec.name)):
        landing = VersionedOutput(spark, f"{output_dir}/{REPLAY}/{spec.name}")
        data_dir = _split_into_files(spark, data_dir, spec, landing, num_batches)
    file_count, max_file_bytes = (
        list_files(spark, data_dir, [spec]).agg(count("*"), F.max("length")).first()
    )
    files_per_batch = (
        ceil(file_count / num_batches) if file_count >= 2 * num_batches else 1
    )
    return read_stream(
        spark,
        data_dir,
        spec,
        max(1, min(files_per_batch, MAX_BATCH_BYTES // (max_file_bytes or 1))),
    )


def start(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `process_batch`.

    With a trigger `interval` such as '5 minutes' it keeps running. Otherwise it processes the available data and stops.
    """
    existing_entries = set(list_names(stream.sparkSession, output_dir)) - {REPLAY}
    if existing_entries and CHECKPOINT not in existing_entries:
        # Batch IDs would restart from 0, and the tables would skip those batches as already merged.
        raise FileExistsError(
            f"{output_dir} holds output but no checkpoint; start in a new folder"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/{CHECKPOINT}"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()

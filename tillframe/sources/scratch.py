"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table survives the loss of any executor, cuts the lineage, and tells Spark its true size, which decides
whether it may be broadcast.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillframe.sources.files import OwnedFolder
from tillframe.sources.parquet import table_path, write_table

# Writes a DataFrame to storage and returns one backed by the written files.
Materializer = Callable[[DataFrame], DataFrame]

_staging_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


@cache
def _create_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="tillframe-")).as_uri()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_temp_folder()


def _get_scratch_parent(spark: SparkSession) -> str:
    return f"{get_scratch_root(spark).rstrip('/')}/tillframe"


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty, uniquely named scratch directory prefixed with `purpose`."""
    return OwnedFolder(spark, _get_scratch_parent(spark), purpose)


def resolve_output_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job in the scratch directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{_get_scratch_parent(spark)}/{job}-{uuid.uuid4().hex}"
    )


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame and return one backed by the files, which are kept until the `staging_scope` exits."""
    folder = create_scratch_folder(df.sparkSession, name)
    if scope := _staging_scope.get():
        scope.callback(folder.remove)
    return write_table(df, table_path(folder.path, name))


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged within the block on exit. Write or collect query results before the block exits."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_staging_scope.reset, _staging_scope.set(exit_stack))
        yield


@contextmanager
def temporary_staging(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like `stage` whose tables are deleted on exit, for intermediate results of iterative jobs."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield lambda df: write_table(df, table_path(folder.path, uuid.uuid4().hex))
    finally:
        folder.remove()


@contextmanager
def partitioned_staging(
    spark: SparkSession, purpose: str, column: str
) -> Iterator[Materializer]:
    """Like `temporary_staging`, but partition the tables by `column` to enable partition pruning.

    Use it within `catalog.writing_unsorted`; otherwise every task first sorts its rows by the partition column.
    """
    folder = create_scratch_folder(spark, purpose)

    def materialize(df: DataFrame) -> DataFrame:
        path = table_path(folder.path, uuid.uuid4().hex)
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        folder.remove()


@contextmanager
def releasing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it finishes within the block, instead of at garbage collection.

    Peak local disk usage for a chain of staged steps is then that of the largest step rather than the sum of all steps.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)

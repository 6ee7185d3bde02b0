"""File utilities for any Hadoop-compatible file system, resolved from the path's scheme."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file rather than a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".pending")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


class OwnedFolder:
    """A uniquely named directory created by this process. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self.path = f"{str(parent).rstrip('/')}/{self.name}"
        self._filesystem, self._target = _resolve_hadoop_path(spark, self.path)
        if not self._filesystem.mkdirs(self._target):
            raise OSError(f"could not create {self.path}")

    @property
    def uri(self) -> str:
        """The fully qualified URI. A catalog would resolve a relative path against its warehouse directory."""
        return self._filesystem.makeQualified(self._target).toString()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._filesystem.delete(self._target, True)

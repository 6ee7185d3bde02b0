"""Atomic, versioned output on plain Parquet.

A job never overwrites earlier output. It writes a new version directory and then adds a commit marker:

    <output>/v00000002-<unique>/customers.parquet/
    <output>/v00000002-<unique>/rejected.parquet/
    <output>/v00000002-<unique>/_COMMITTED

Readers use the latest directory with a marker, so after a failure they see either all the old tables or all the new
ones. No data is renamed, which makes this safe on object stores too. Each output supports a single writer at a time.
"""

import json
import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillframe.concurrency import run_concurrently
from tillframe.sources import files
from tillframe.sources.parquet import table_path, write_table

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
VERSION_NAME_PATTERN = re.compile(r"v([0-9]{8})-[0-9a-f]+")


@dataclass
class Version:
    """A set of tables committed together. `path` is a data directory; `notes` is the commit marker's metadata."""

    spark: SparkSession
    name: str
    path: str
    notes: dict[str, Any]
    _schemas: dict[str, StructType] = field(default_factory=dict, repr=False)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table to an uncommitted version, and return a DataFrame backed by the written files."""
        self._schemas[table] = df.schema
        return write_table(df, table_path(self.path, table))

    def read(self, table: str) -> DataFrame:
        """Read a table from this version, skipping schema inference if this instance wrote it."""
        reader = (
            self.spark.read.schema(self._schemas[table])
            if table in self._schemas
            else self.spark.read
        )
        return reader.parquet(table_path(self.path, table))


class VersionedOutput:
    """A job's versioned output directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._own_folders: dict[str, files.OwnedFolder] = {}

    def _version_names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def current(self, **required_metadata: Any) -> Version | None:
        """Return the latest committed version, or None if it is missing, dropped or lacks the required metadata."""
        for name in reversed(self._version_names()):
            marker_path = f"{self.path}/{name}/{COMMIT_MARKER}"
            if files.exists(self.spark, marker_path):
                metadata = json.loads(files.read_text(self.spark, marker_path))
                is_usable = (
                    not metadata.get("dropped")
                    and required_metadata.items() <= metadata.items()
                )
                return (
                    Version(self.spark, name, f"{self.path}/{name}", metadata)
                    if is_usable
                    else None
                )
        return None

    def read(self, table: str) -> DataFrame:
        """Read a table from the current version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no committed output")
        return version.read(table)

    @contextmanager
    def new_version(self, **metadata: Any) -> Iterator[Version]:
        """Yield an empty version to write to, and commit it only if the block exits without an error."""
        names = self._version_names()
        version_number = (
            int(VERSION_NAME_PATTERN.fullmatch(names[-1]).group(1)) + 1 if names else 1
        )
        folder = files.OwnedFolder(self.spark, self.path, f"v{version_number:08d}")
        self._own_folders[folder.name] = folder
        version = Version(self.spark, folder.name, folder.path, metadata)
        yield version
        files.create_text(
            self.spark, f"{version.path}/{COMMIT_MARKER}", json.dumps(version.notes)
        )
        logger.info("committed %s", version.path)

    def publish(self, tables: Mapping[str, DataFrame], **metadata: Any) -> Version:
        """Write independent tables concurrently and commit them atomically as a new version."""
        with self.new_version(**metadata) as version:
            run_concurrently(
                self.spark,
                *(partial(version.write, name, df) for name, df in tables.items()),
            )
        return version

    def remove_own_versions(self, keep: frozenset[str] = frozenset()) -> None:
        """Delete the versions this instance wrote, except those in `keep`. Earlier runs' files are never deleted."""
        for name in [name for name in self._own_folders if name not in keep]:
            self._own_folders.pop(name).remove()

    def drop(self) -> None:
        """Commit a tombstone that hides the output from readers, then delete the other versions this instance wrote."""
        tombstone = self.publish({}, dropped=True)
        self.remove_own_versions(keep=frozenset([tombstone.name]))

"""A persisted table that merges numbered batches with exactly-once semantics."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillframe.sources.parquet import table_path
from tillframe.sources.versions import Version, VersionedOutput

logger = logging.getLogger(__name__)

ROWS = "rows"


class IncrementalTable:
    """A table that is updated incrementally by merging batches into it.

    `combine` reduces the rows of consecutive batches, for example by summing per key or by keeping the latest row per
    key. It must preserve the schema and be associative across batches. By default rows are appended.

    With `max_parts=1` every batch rewrites the table (copy-on-write), which suits small aggregates. Use a higher limit
    for larger tables: each batch then writes only its own rows as a new part, and readers combine the parts
    (merge-on-read). When a tier would reach `max_parts` parts, they are compacted into one part of the next tier. Both
    the part count and the write amplification therefore grow only logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_parts: int = 1,
    ):
        self._spark = spark
        self._output = VersionedOutput(spark, path)
        self._combine = combine
        self._max_parts = max_parts

    def _read_parts(self, version: Version, parts: Iterable[str]) -> DataFrame:
        paths = [table_path(f"{self._output.path}/{part}", ROWS) for part in parts]
        return self._spark.read.schema(
            StructType.fromJson(version.notes["schema"])
        ).parquet(*paths)

    def _parts_to_absorb(self, part_tiers: dict[str, int]) -> tuple[list[str], int]:
        """Return the existing parts to compact into the next part, and that part's tier."""
        if self._max_parts == 1:
            return list(part_tiers), 0
        parts_to_compact, tier = [], 0
        while (
            len(tier_parts := [part for part in part_tiers if part_tiers[part] == tier])
            >= self._max_parts - 1
        ):
            parts_to_compact, tier = parts_to_compact + tier_parts, tier + 1
        return parts_to_compact, tier

    def last_batch(self) -> int:
        """Return the ID of the last merged batch, or -1 if there is none."""
        version = self._output.current()
        return version.notes["last_batch"] if version else -1

    def merge(self, batch_id: int, df: DataFrame) -> bool:
        """Merge a batch that is already reduced by `combine`. Return False if it or a later batch was already merged.

        The batch ID is committed atomically with the rows, so retrying a batch after a failure is idempotent.
        """
        previous_version = self._output.current()
        if previous_version and batch_id <= previous_version.notes["last_batch"]:
            logger.info("%s already holds batch %s", self._output.path, batch_id)
            return False
        part_tiers = previous_version.notes["parts"] if previous_version else {}
        parts_to_compact, tier = self._parts_to_absorb(part_tiers)
        if parts_to_compact:
            df = self._combine(
                self._read_parts(previous_version, parts_to_compact).unionByName(df)
            )
        with self._output.new_version(
            last_batch=batch_id, schema=df.schema.jsonValue()
        ) as version:
            version.write(ROWS, df)
            retained_parts = {
                part: part_tiers[part]
                for part in part_tiers
                if part not in parts_to_compact
            }
            version.notes["parts"] = retained_parts | {version.name: tier}
        # Retain the previous version's parts for one more batch so that in-flight reads can finish.
        self._output.remove_own_versions(keep=frozenset([*part_tiers, version.name]))
        return True

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        version = self._output.current()
        if version is None:
            raise FileNotFoundError(f"{self._output.path} has not taken in any batch")
        df = self._read_parts(version, version.notes["parts"])
        return df if len(version.notes["parts"]) == 1 else self._combine(df)

"""Output tracking for report runs, with support for resuming an interrupted run."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tillframe import __version__
from tillframe.sources.catalog import temporary_table
from tillframe.sources.parquet import fingerprint_tables
from tillframe.sources.specs import TableSpec
from tillframe.sources.versions import VersionedOutput

RunSignature = dict[str, Any]


def build_run_signature(
    spark: SparkSession,
    data_dir: str,
    input_specs: Sequence[TableSpec],
    **parameters: Any,
) -> RunSignature:
    """Build a signature of everything a run's results depend on. Outputs with a matching signature can be reused."""
    return {
        "library": __version__,
        "inputs": fingerprint_tables(spark, data_dir, input_specs),
        **parameters,
    }


class ReportRun:
    """Writes each output to `<output_dir>/<kind>/<name>`, unless it already exists with the run's signature."""

    def __init__(self, spark: SparkSession, output_dir: str, stamp: RunSignature):
        self._spark = spark
        self._output_dir = output_dir
        self._stamp = stamp
        self._outputs: list[tuple[str, str, int, bool]] = []

    def _output(self, kind: str, name: str) -> VersionedOutput:
        return VersionedOutput(self._spark, f"{self._output_dir}/{kind}/{name}")

    def has(self, kind: str, name: str) -> bool:
        """Return whether an output is already up to date."""
        return self._output(kind, name).current(stamp=self._stamp) is not None

    def write(self, kind: str, name: str, df: DataFrame) -> DataFrame:
        """Write an output unless it is up to date, and return a DataFrame that reads it."""
        output = self._output(kind, name)
        version = output.current(stamp=self._stamp) or output.publish(
            {name: df}, stamp=self._stamp
        )
        written_df = version.read(name)
        self.record(kind, name, written_df)
        return written_df

    def record(
        self, kind: str, name: str, written_df: DataFrame, kept: bool = True
    ) -> None:
        """Add a written table to the run summary."""
        self._outputs.append((kind, name, written_df.count(), kept))

    def record_count(self, kind: str, name: str, row_count: int) -> None:
        """Add a written table with a known row count to the run summary, without reading it."""
        self._outputs.append((kind, name, row_count, True))

    @contextmanager
    def temporary(self, kind: str, name: str, df: DataFrame) -> Iterator[DataFrame]:
        """Write a temporary output that is dropped on exit, even on error. It is still listed in the summary.

        It is stored in scratch space, so even a killed run leaves none of its rows in the output directory.
        """
        with temporary_table(df, name) as written_df:
            self.record(kind, name, written_df, kept=False)
            yield written_df

    def finish(self, *kinds: str) -> DataFrame:
        """Write and return the summary of the given output kinds. Its signature marks the run as complete."""
        summary_rows = [
            struct(
                lit(name).alias("output_name"),
                lit(kind).alias("kind"),
                lit(row_count).cast("long").alias("row_count"),
                lit(kept).alias("kept"),
            )
            for kind, name, row_count, kept in sorted(self._outputs)
            if kind in kinds
        ]
        summary_df = self._spark.range(1, numPartitions=1).select(
            inline(array(*summary_rows))
        )
        output = VersionedOutput(self._spark, f"{self._output_dir}/summary")
        return output.publish({"summary": summary_df}, stamp=self._stamp).read(
            "summary"
        )

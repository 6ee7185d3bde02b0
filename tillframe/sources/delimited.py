"""Read and write CSV files with headers, using a dialect that round-trips arbitrary text."""

from pyspark.sql import DataFrame, SparkSession

from tillframe.sources.specs import TableSpec

# RFC 4180 quoting: quotes are escaped by doubling and backslashes are literal. Surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}

# Multiline CSV is not splittable, so each file is read by a single task. Cap rows per file to keep those tasks short.
ROWS_PER_FILE = 1_000_000


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV to `folder`, which must not already exist."""
    frame.write.options(
        **CSV_OPTIONS, lineSep="\n", quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, spec: TableSpec, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV with the spec's schema. Empty strings become null; a header mismatch or malformed row fails the read."""
    reader = spark.read.schema(spec.schema).options(**CSV_OPTIONS, lineSep=line_sep)
    return reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")

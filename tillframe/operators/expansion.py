"""Replicate rows according to a count column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from tillframe.session import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in a new column `index_col`.

    Each row's copies are generated in chunks distributed across all tasks, so the count may be very large.
    """
    chunk_starts = sequence(lit(1), col(count_col), lit(COPIES_PER_CHUNK))
    chunks = df.where(col(count_col) > 0).withColumn("_start", explode(chunk_starts))
    chunk_end = least(col(count_col), col("_start") + (COPIES_PER_CHUNK - 1))
    return (
        chunks.repartition(get_shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn(index_col, explode(sequence("_start", chunk_end)))
        .drop("_start")
    )

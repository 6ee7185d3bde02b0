"""Deterministic sampling that depends only on the input files and a seed, not on partitioning or cluster size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

SAMPLING_RESOLUTION = 2**40


def deterministic_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet table with probability `fraction`, using a filter on the scan.

    Rows are selected by a hash of their source file and row index, so duplicate rows are sampled independently.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction}")
    metadata = df.metadataColumn("_metadata")
    row_hash = xxhash64(
        lit(seed), metadata["file_name"], metadata["file_size"], metadata["row_index"]
    )
    return df.where(
        pmod(row_hash, lit(SAMPLING_RESOLUTION)) < fraction * SAMPLING_RESOLUTION
    )

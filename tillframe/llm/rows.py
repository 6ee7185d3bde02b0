"""Helpers for row keys, fold assignment and sampling training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    xxhash64,
)

MAX_DOC_ID = 2**63 - 1


def doc_id_or_max(docs: DataFrame) -> Column:
    """Return `doc_id`, replacing nulls with `MAX_DOC_ID` so they sort last."""
    return coalesce(docs["doc_id"].cast("long"), lit(MAX_DOC_ID))


def row_key(docs: DataFrame) -> Column:
    """Build a key for joining results back to rows. It sorts by ID and distinguishes texts with a shared or null ID."""
    # Cast to nullable fields to match a stored key. Otherwise a join adds an implicit cast and loses the partitioning.
    return struct(doc_id_or_max(docs), xxhash64(docs["text"])).cast(
        "struct<doc: long, text_hash: long>"
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return `doc_id`, `text` and a boolean `label` for up to `sample_size` labelled IDs with the lowest hashes.

    Labels other than 0 and 1 are ignored, as are IDs with conflicting labels. The limit bounds the broadcast size.
    """
    mean_labels_df = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("share"))
    )
    sampled_labels_df = (
        mean_labels_df.where(col("share").isin(0, 1))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    sample_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return sample_df.select("doc_id", "text", (col("share") == 1).alias("label"))

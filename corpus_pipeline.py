"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tillframe.llm import decontamination, pseudonyms, quality, simhash
from tillframe.llm.queries import build_packing_plan, get_pseudonym_key
from tillframe.llm.tables import read_benchmark, read_documents, read_labels
from tillframe.sources.scratch import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed rules or by rules trained on the labelled documents in ``data_dir``.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    rules = quality.train_rejection_rules(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    return quality.keep_good_documents(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``data_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, decontamination.find_leaks(docs, read_benchmark(spark, data_dir))
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with pseudonyms using the session's key. All rows are kept, and null texts remain null."""
    return pseudonyms.pseudonymise_documents(docs, get_pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. A null or empty text yields only the EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_pseudonyms", pseudonymise),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materialising each result as Parquet for the next stage."""
    docs = read_documents(spark, data_dir)
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir), stage_name)
    return docs

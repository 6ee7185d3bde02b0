"""Readers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from tillframe.sources.parquet import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, and metadata columns such as `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id`, plus `quality` and `toxic` as 0, 1 or null."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data: `item_id` and `text`."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(table_path(data_dir, "pages"))

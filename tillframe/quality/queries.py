"""Data quality checks that run on a data directory. Each returns no rows if there are no violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillframe.operators.totals import union_all
from tillframe.quality import checks
from tillframe.retail.tables import RetailTables
from tillframe.sources.parquet import read_table
from tillframe.sources.specs import CUSTOMER_FEED, CUSTOMERS, ORDER_LINES, RETAIL_TABLES


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are duplicated or contain a null in the order lines and the customer feed (treated as inserts)."""
    table_keys = (
        (ORDER_LINES, ORDER_LINES.primary_key),
        (CUSTOMER_FEED, CUSTOMERS.primary_key),
    )
    violations_df = union_all(
        checks.find_primary_key_violations(
            read_table(spark, data_dir, spec), keys
        ).withColumn("table_name", lit(spec.name))
        for spec, keys in table_keys
    )
    return violations_df.select("table_name", *ORDER_LINES.primary_key, "row_count")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retail rows that reference a missing manager, order, customer or product."""
    tables = RetailTables.read(spark, data_dir)
    violations_df = union_all(
        checks.find_foreign_key_violations(tables[spec.name], spec, tables)
        for spec in RETAIL_TABLES
        if spec.foreign_keys
    )
    return violations_df.select(
        "table_name", "column_name", "missing_id", *ORDER_LINES.primary_key
    )


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retail values that are not among their column's allowed values."""
    return union_all(
        checks.find_domain_violations(read_table(spark, data_dir, spec), spec)
        for spec in RETAIL_TABLES
        if spec.allowed
    )


def check_declared_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retail values that exceed their column's declared size in bytes or digits."""
    return union_all(
        checks.find_size_violations(read_table(spark, data_dir, spec), spec)
        for spec in RETAIL_TABLES
    )

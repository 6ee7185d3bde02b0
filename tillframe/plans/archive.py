"""Archival of old order lines and the parent rows that only they reference."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from tillframe.operators.totals import union_all
from tillframe.retail.tables import RetailTables
from tillframe.sources.scratch import resolve_output_dir, temporary_staging
from tillframe.sources.specs import ORDER_LINES
from tillframe.sources.versions import Version, VersionedOutput


def archive_lines(
    tables: RetailTables, condition: Column, output: VersionedOutput
) -> Version:
    """Publish `<table>_archive` and the remaining `<table>` for order lines and their three parents, plus `requests`.

    A line is archived if the condition is true. A parent row is archived if an archived line references it and no
    remaining line does. All tables are published atomically, so an interruption cannot leave a row deleted but not
    archived.
    """
    lines_df = tables.order_lines
    should_archive = condition.eqNullSafe(True)
    output_tables = {
        ORDER_LINES.name: lines_df.where(~should_archive),
        f"{ORDER_LINES.name}_archive": lines_df.where(condition),
    }
    parent_refs = [
        struct(lit(table).alias("table_name"), col(key).alias("row_id"))
        for key, table in ORDER_LINES.foreign_keys.items()
    ]
    ref_counts_df = (
        lines_df.select(inline(array(*parent_refs)), should_archive.alias("moves"))
        .groupBy("table_name", "row_id")
        .agg(
            count_if("moves").alias("archived_lines"),
            count_if(~col("moves")).alias("blocking_lines"),
        )
    )
    with temporary_staging(output.spark, "archive") as stage_temp:
        candidates_df = stage_temp(
            ref_counts_df.where(col("archived_lines") > 0).withColumn(
                "deleted", col("blocking_lines") == 0
            )
        )
        request_dfs = []
        for key, table in ORDER_LINES.foreign_keys.items():
            requests_df, join_condition = candidates_df.where(
                col("table_name") == table
            ), col(key) == col("row_id")
            request_dfs.append(
                requests_df.join(tables[table], join_condition, "left_semi")
            )
            output_tables[table] = tables[table].join(
                requests_df.where("deleted"), join_condition, "left_anti"
            )
            output_tables[f"{table}_archive"] = tables[table].join(
                requests_df.where("deleted"), join_condition, "left_semi"
            )
        return output.publish({**output_tables, "requests": union_all(request_dfs)})


def retail_archive_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2012-01-01",
) -> DataFrame:
    """Archive the lines ordered before `cutoff`, and the orders, customers and products that only they reference.

    Lines with a null order date are retained. Returns one row per parent of an archived line, with its archived and
    remaining line counts and whether it was deleted.
    """
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "retail_archive")
    )
    is_before_cutoff = col("order_date") < date.fromisoformat(str(cutoff))
    return archive_lines(
        RetailTables.read(spark, data_dir), is_before_cutoff, output
    ).read("requests")

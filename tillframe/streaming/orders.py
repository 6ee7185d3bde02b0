"""Tables with one row per order or order line, updated incrementally from CDC streams.

These tables are too large to rewrite for every micro-batch. Each batch writes only its changed rows, and every
`MAX_PARTS` parts of the same tier are compacted into one, so older rows are rewritten less and less often.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillframe.concurrency import run_concurrently
from tillframe.operators.merging import get_latest_per_key
from tillframe.operators.totals import union_all
from tillframe.quality import validation
from tillframe.retail.tables import RetailTables, is_returned
from tillframe.sources.incremental import IncrementalTable
from tillframe.sources.scratch import temporary_staging
from tillframe.sources.specs import CDC_ORDER_COLUMNS, ORDER_LINES
from tillframe.streaming.runtime import start

MAX_PARTS = 16


def _get_latest_versions(lines: DataFrame) -> DataFrame:
    return get_latest_per_key(
        lines, ORDER_LINES.primary_key, CDC_ORDER_COLUMNS, summed=["version_count"]
    )


def get_current_lines_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the table of each order line's latest valid record, cast to the target schema, with `version_count`."""
    return IncrementalTable(
        spark, f"{output_dir}/lines", _get_latest_versions, MAX_PARTS
    )


def get_rejected_records_table(
    spark: SparkSession, output_dir: str
) -> IncrementalTable:
    """Return the quarantine table of deduplicated invalid records, with their raw values and rejection reason."""
    return IncrementalTable(spark, f"{output_dir}/rejected", max_parts=MAX_PARTS)


def _deduplicate_records(records: DataFrame, seen_ids: IncrementalTable) -> DataFrame:
    """Deduplicate a batch and drop the records already seen in earlier batches.

    Streaming `dropDuplicates` would shuffle all duplicates of a record to one task, whereas this deduplicates map-side
    first. Record IDs roughly follow arrival order, so filtering on the batch's ID range skips most stored files.
    """
    if seen_ids.last_batch() < 0:
        return records.distinct()
    min_id, max_id = records.agg(F.min("record_id"), F.max("record_id")).first()
    seen_in_range = seen_ids.read().where(col("record_id").between(min_id, max_id))
    return records.distinct().join(seen_in_range, "record_id", "left_anti")


def start_order_line_intake(
    feed: DataFrame, tables: RetailTables, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Validate order line records against the parent `tables`, and upsert the latest valid version of each line."""
    spark = feed.sparkSession
    lines = get_current_lines_table(spark, output_dir)
    quarantine = get_rejected_records_table(spark, output_dir)
    seen_ids = IncrementalTable(spark, f"{output_dir}/seen", max_parts=MAX_PARTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_staging(spark, "intake") as materialize:
            validated = materialize(
                validation.validate(
                    _deduplicate_records(batch_df, seen_ids), ORDER_LINES, tables
                )
            )
            accepted = validation.get_accepted_rows(
                validated, ORDER_LINES, *CDC_ORDER_COLUMNS
            ).withColumn("version_count", lit(1))
            run_concurrently(
                spark,
                lambda: lines.merge(batch_id, _get_latest_versions(accepted)),
                lambda: quarantine.merge(
                    batch_id, validation.get_rejected_rows(validated)
                ),
            )
            # Commit the IDs last, so that a batch retried after a failure doesn't drop its own records as duplicates.
            seen_ids.merge(batch_id, validated.select("record_id"))

    return start(feed, output_dir, process_batch, interval)


def _get_latest_statuses(orders: DataFrame) -> DataFrame:
    return get_latest_per_key(orders, ["order_id"], ["batch_id"])


def _get_returns_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    return IncrementalTable(
        spark, f"{output_dir}/returns", _get_latest_statuses, MAX_PARTS
    )


def read_returned_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the return date, line count and sales of each order that has lines and whose latest status is a return."""
    orders = _get_returns_table(spark, output_dir).read().where("returned")
    return orders.select("order_id", "returned_on", "returned_lines", "returned_sales")


def start_returned_sales(
    statuses: DataFrame, lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Match status changes with order lines, and retract a return when a later status supersedes it.

    The two streams are unioned and aggregated by order. This keeps one small state row per order, whereas a
    stream-stream join without a watermark would have to keep every line in state.
    """
    spark = statuses.sparkSession
    returns_table = _get_returns_table(spark, output_dir)
    events = union_all(
        [
            statuses.select(
                "order_id",
                struct(*CDC_ORDER_COLUMNS, is_returned().alias("returned")).alias(
                    "status"
                ),
            ),
            lines.select("order_id", lit(True).alias("is_line"), "line_sales"),
        ]
    )
    orders = (
        events.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("status").alias("status"),
            count("is_line").alias("returned_lines"),
            F.sum("line_sales").alias("returned_sales"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched = batch_df.where(
            col("status").isNotNull() & (col("returned_lines") > 0)
        ).select(
            "order_id",
            lit(batch_id).cast("long").alias("batch_id"),
            "status.returned",
            col("status.changed_at").cast("date").alias("returned_on"),
            "returned_lines",
            "returned_sales",
        )
        with temporary_staging(spark, "returns") as materialize:
            # Materializing runs the stateful aggregation exactly once, even if the table has already merged this batch.
            returns_table.merge(batch_id, materialize(matched))

    return start(orders, output_dir, process_batch, interval)

"""Data marts built from the coffee facts: incrementally updated yearly totals and a denormalized snapshot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
)

from tillframe.coffee.tables import CoffeeTables
from tillframe.functions.arithmetic import cast_decimals_to_double
from tillframe.operators.totals import add_up
from tillframe.sources.catalog import create_table_as, generate_table_name
from tillframe.sources.incremental import IncrementalTable
from tillframe.sources.parquet import list_files
from tillframe.sources.scratch import resolve_output_dir, temporary_staging
from tillframe.sources.specs import COFFEE_FACTS, COFFEE_MEASURES

# New postings are merged in batches by posting year. Each of these years starts a new batch.
BATCH_YEARS = (2013, 2014)
BATCHES_PER_DELIVERY = len(BATCH_YEARS) + 1

SNAPSHOT_ATTRIBUTES = ("state_name", "market", "prod_name", "prod_type", "prod_line")


def area_year_totals(postings_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate row counts and measures by area ID and sale year. `late_rows` counts rows posted in a later year."""
    return postings_df.groupBy(
        "area_id", F.year("sale_date").alias("sale_year"), *extra_keys
    ).agg(
        count("*").alias("fact_rows"),
        count_if(F.year("posted_at") > F.year("sale_date")).alias("late_rows"),
        *[F.sum(measure).alias(measure) for measure in COFFEE_MEASURES],
    )


def get_totals_table(spark: SparkSession, output_dir: str) -> IncrementalTable:
    """Return the stored `area_year_totals` table. Each batch adds a part, and older parts are compacted less often."""
    combine = partial(add_up, keys=["area_id", "sale_year"])
    return IncrementalTable(
        spark, f"{output_dir}/totals", combine, BATCHES_PER_DELIVERY
    )


def _register_new_files(manifest: IncrementalTable, files_df: DataFrame) -> None:
    """Register the files that are not yet in the manifest as its next delivery."""
    delivery_id = manifest.last_batch() + 1
    new_files_df = files_df.drop("path")
    if delivery_id:
        new_files_df = new_files_df.join(
            manifest.read(), new_files_df.columns, "left_anti"
        )
        if modified_file := new_files_df.join(
            manifest.read(), "name", "left_semi"
        ).first():
            raise ValueError(
                f"{modified_file.name} changed after it was merged; deliver new postings as new files"
            )
    if not delivery_id or not new_files_df.isEmpty():
        manifest.merge(
            delivery_id, new_files_df.withColumn("delivery", lit(delivery_id))
        )


def _merge_delivery(
    totals: IncrementalTable, delivery_id: int, postings_df: DataFrame
) -> None:
    """Aggregate the postings in one pass, and merge the batches that are not yet in `totals`."""
    first_batch_id = delivery_id * BATCHES_PER_DELIVERY
    batch_expr = sum(
        (
            (F.year("posted_at") >= year).eqNullSafe(True).cast("int")
            for year in BATCH_YEARS
        ),
        lit(first_batch_id),
    )
    with temporary_staging(postings_df.sparkSession, "delivery") as stage_temp:
        batch_totals_df = stage_temp(
            area_year_totals(postings_df.withColumn("batch", batch_expr), "batch")
        )
        for batch_id in range(first_batch_id, first_batch_id + BATCHES_PER_DELIVERY):
            totals.merge(
                batch_id, batch_totals_df.where(col("batch") == batch_id).drop("batch")
            )


def area_year_totals_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh and return the yearly area totals, including late-arriving postings for closed years.

    Only files that have not been merged yet are read, regardless of `posted_at`. They are recorded in a manifest first,
    so an interrupted run resumes with the same batches. A merged file may be deleted, but not rewritten or compacted.
    """
    output_dir = resolve_output_dir(spark, output_dir, "area_year_totals")
    totals = get_totals_table(spark, output_dir)
    manifest = IncrementalTable(spark, f"{output_dir}/files", max_parts=16)
    # Identify files by their path relative to the data directory, so that the directory's own path can change.
    relative_path = regexp_extract(
        "path", rf".*/({COFFEE_FACTS.name}\.parquet(/.*)?)$", 1
    )
    files_df = list_files(spark, data_dir, [COFFEE_FACTS]).withColumn(
        "name", relative_path
    )
    _register_new_files(manifest, files_df)
    for delivery_id in range(
        (totals.last_batch() + 1) // BATCHES_PER_DELIVERY, manifest.last_batch() + 1
    ):
        file_names_df = (
            manifest.read().where(col("delivery") == delivery_id).select("name")
        )
        delivery_files = file_names_df.join(files_df, "name", "left").collect()
        if missing_files := [file.name for file in delivery_files if file.path is None]:
            raise FileNotFoundError(
                f"{missing_files[0]} was removed before all of it was merged"
            )
        reader = spark.read.schema(COFFEE_FACTS.schema)
        _merge_delivery(
            totals, delivery_id, reader.parquet(*[file.path for file in delivery_files])
        )
    return cast_decimals_to_double(totals.read())


def save_snapshot(
    tables: CoffeeTables, name: str, parent_dir: str, replace: bool = False
) -> DataFrame:
    """Save the facts joined with state and product attributes as a catalog table partitioned by `sale_year`."""
    snapshot_df = tables.with_names(tables.facts_with_area()).select(
        *tables.facts.columns,
        *SNAPSHOT_ATTRIBUTES,
        F.year("sale_date").alias("sale_year"),
    )
    return create_table_as(
        snapshot_df, name, parent_dir, partition_by=["sale_year"], replace=replace
    )


def coffee_mart_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Save the joined coffee facts as a catalog table, and return its totals by year, market and product type.

    Fails if the table already exists, unless `replace` is set. A table name is generated if none is given.
    """
    parent_dir = resolve_output_dir(spark, output_dir, "coffee_mart")
    table = table or generate_table_name("coffee_mart")
    snapshot_df = save_snapshot(
        CoffeeTables.read(spark, data_dir), table, parent_dir, replace
    )
    totals_df = snapshot_df.groupBy("sale_year", "market", "prod_type").agg(
        count("*").alias("fact_rows"),
        count_distinct("area_id").alias("area_count"),
        F.sum("act_sales").alias("total_sales"),
        F.sum("act_profit").alias("total_profit"),
    )
    return cast_decimals_to_double(totals_df)

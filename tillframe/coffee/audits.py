"""Data quality audits for the coffee reports: facts dropped by joins and totals inflated by duplicate postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, year

from tillframe.coffee.tables import CoffeeTables
from tillframe.functions.arithmetic import null_to_zero, sum_if
from tillframe.operators.joins import lookup
from tillframe.operators.totals import sum_by


def audit_unmatched_facts(tables: CoffeeTables) -> DataFrame:
    """Aggregate row counts, sales and profit by year and join outcome.

    The outcome identifies the first dimension that a fact fails to match, or is 'matched' if all joins succeed.
    """
    products = tables.products.select("product_id", lit(True).alias("has_product"))
    areas = tables.areas.withColumn("has_area", lit(True))
    states = tables.states.select("state_id", lit(True).alias("has_state"))

    product_outcome = (
        when(col("product_id").isNull(), "null_product")
        .when(col("has_product").isNull(), "unknown_product")
        .otherwise("matched")
    )
    area_totals = (
        lookup(tables.facts, {"product_id": products}, "left")
        .groupBy(
            "area_id",
            year("sale_date").alias("sale_year"),
            product_outcome.alias("product_outcome"),
        )
        .agg(
            count("*").alias("fact_rows"),
            F.sum("act_sales").alias("total_sales"),
            F.sum("act_profit").alias("total_profit"),
        )
    )
    outcome = (
        when(col("area_id").isNull(), "null_area")
        .when(col("has_area").isNull(), "unknown_area")
        .when(col("has_state").isNull(), "no_state")
        .otherwise(col("product_outcome"))
    )
    joined_df = lookup(
        area_totals.join(areas, "area_id", "left"), {"state_id": states}, "left"
    )
    return sum_by(
        joined_df,
        ["sale_year", outcome.alias("outcome")],
        "fact_rows",
        "total_sales",
        "total_profit",
    )


def find_duplicate_postings(facts: DataFrame) -> DataFrame:
    """Return the areas with duplicate facts, ignoring `posted_at`, and the resulting excess rows, sales and profit."""
    posting_counts = facts.groupBy(
        *[name for name in facts.columns if name != "posted_at"]
    ).count()
    duplicate_count = col("count") - 1
    area_totals = posting_counts.groupBy("area_id").agg(
        F.sum("count").alias("fact_rows"),
        F.sum(duplicate_count).alias("extra_rows"),
        null_to_zero(
            sum_if(duplicate_count > 0, col("act_sales") * duplicate_count)
        ).alias("extra_sales"),
        null_to_zero(
            sum_if(duplicate_count > 0, col("act_profit") * duplicate_count)
        ).alias("extra_profit"),
    )
    return area_totals.where(col("extra_rows") > 0)

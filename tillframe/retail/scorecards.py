"""Customer and manager scorecards, and an audit of duplicate names that the rankings aggregate together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, year

from tillframe.functions.arithmetic import null_to_zero, percent, sum_if
from tillframe.functions.ordering import descending
from tillframe.operators.joins import lookup
from tillframe.operators.ranking import rank_within
from tillframe.operators.totals import union_all
from tillframe.retail.tables import RetailTables, is_returned, list_price, sum_sales_by
from tillframe.sources.specs import CATEGORIES

CATEGORY_SHARES = {
    f"{category.lower().replace(' ', '_')}_pct": category for category in CATEGORIES
}


def customer_scorecard(tables: RetailTables) -> DataFrame:
    """Summarize orders, returns, sales, margin and category shares per account. Accounts with no lines get 0 totals."""
    returned_headers = tables.order_headers.where(is_returned())
    lines = lookup(
        tables.order_lines,
        {"prod_id": tables.products, "order_id": returned_headers},
        "left",
    )
    order_totals = lines.groupBy(
        "cust_id", "order_id", is_returned().alias("returned")
    ).agg(
        F.sum("line_sales").alias("sales"),
        F.sum(col("line_sales") * col("margin")).alias("earned"),
        *[
            sum_if(col("category") == category, "line_sales").alias(name)
            for name, category in CATEGORY_SHARES.items()
        ],
    )
    metrics = {
        "order_count": count("order_id"),
        "returned_orders": count_if("returned"),
        "total_sales": F.sum("sales"),
        "net_sales": sum_if(~col("returned"), "sales"),
        "total_margin": F.sum("earned"),
    }
    customer_totals = order_totals.groupBy("cust_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        *[F.sum(name).alias(name) for name in CATEGORY_SHARES],
    )
    return tables.customers.join(customer_totals, "cust_id", "left").select(
        "cust_id",
        *[null_to_zero(name).alias(name) for name in metrics],
        *[
            percent(null_to_zero(name), "total_sales").alias(name)
            for name in CATEGORY_SHARES
        ],
    )


def manager_scorecard(tables: RetailTables) -> DataFrame:
    """Summarize customers, orders, sales, returns, margin, price gap and yearly sales rank per manager and year."""
    dimensions = {
        "prod_id": tables.products,
        "cust_id": tables.customers,
        "order_id": tables.order_headers,
    }
    territory_totals = (
        lookup(tables.order_lines, dimensions)
        .groupBy("region_id", year("order_date").alias("order_year"))
        .agg(
            count_distinct("cust_id").alias("customer_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("line_sales").alias("total_sales"),
            sum_if(is_returned(), "line_sales").alias("returned_sales"),
            F.sum(col("line_sales") * col("margin")).alias("total_margin"),
            (F.sum("line_sales") - F.sum(list_price())).alias("price_gap"),
        )
    )
    return tables.with_manager(territory_totals).select(
        "region_id",
        "order_year",
        "manager",
        "customer_count",
        "order_count",
        "total_sales",
        "returned_sales",
        "total_margin",
        "price_gap",
        rank_within(["order_year"], descending("total_sales"))
        .cast("long")
        .alias("year_rank"),
    )


def _find_shared_names(
    lines: DataFrame,
    dimension: DataFrame,
    table_name: str,
    key_column: str,
    name_column: str,
) -> DataFrame:
    sales_by_id = dimension.join(sum_sales_by(lines, key_column), key_column, "left")
    totals_by_name = sales_by_id.groupBy(
        lit(table_name).alias("table_name"), col(name_column).alias("shared_name")
    ).agg(
        count("*").alias("id_count"),
        F.sum("total_sales").alias("total_sales"),
        F.max("total_sales").alias("largest_id_sales"),
    )
    return totals_by_name.where(col("id_count") > 1)


def shared_name_audit(tables: RetailTables) -> DataFrame:
    """Return customer and product names shared by multiple ids, with their combined and maximum per-id sales."""
    return union_all(
        [
            _find_shared_names(
                tables.order_lines,
                tables.customers,
                "customers",
                "cust_id",
                "cust_name",
            ),
            _find_shared_names(
                tables.order_lines, tables.products, "products", "prod_id", "prod_name"
            ),
        ]
    )

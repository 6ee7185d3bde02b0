"""Best- and worst-selling products. Reports by name aggregate all products with the same name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from tillframe.functions.arithmetic import Number, decimal_lit, sum_if
from tillframe.functions.dates import in_years
from tillframe.functions.ordering import SortOrder, ascending, descending
from tillframe.operators.ranking import top_k_with_ties, with_prefix_sums
from tillframe.operators.totals import sum_by
from tillframe.retail.pricing import list_price_aggregates
from tillframe.retail.tables import RetailTables, sum_sales_by
from tillframe.sources.scratch import stage

# Default year for the best-seller report.
REPORT_YEAR = 2011


def _aggregate_product_sales(
    lines: DataFrame, products: DataFrame, *aggregates: Column
) -> DataFrame:
    return sum_sales_by(lines, "prod_id", *aggregates).join(products, "prod_id")


def _rank_product_names(
    product_sales: DataFrame, order: SortOrder, k: int
) -> DataFrame:
    totals_by_name = sum_by(product_sales, ["prod_name"], order.column)
    return top_k_with_ties(totals_by_name, order, k).select(
        "rank", "prod_name", order.column
    )


def product_totals(tables: RetailTables, year: int = REPORT_YEAR) -> DataFrame:
    """Return each sold product's total sales, sales in `year` and list price components.

    Pass the result to a report as `totals` to avoid rescanning the order lines.
    """
    in_year = in_years("order_date", year)
    year_aggregates = [
        bool_or(in_year).alias("sold_in_year"),
        sum_if(in_year, "line_sales").alias("year_sales"),
    ]
    products = tables.products.select("prod_id", "prod_name", "unit_price", "margin")
    return _aggregate_product_sales(
        tables.order_lines, products, *year_aggregates, *list_price_aggregates()
    )


def top_products_in_year(
    tables: RetailTables,
    year: int = REPORT_YEAR,
    k: int = 5,
    *,
    totals: DataFrame | None = None
) -> DataFrame:
    """Return the top `k` product names by sales ordered in `year`, including ties.

    Accepts precomputed `product_totals` for the same year as `totals`.
    """
    if totals is None:
        product_sales = _aggregate_product_sales(
            tables.order_lines.where(in_years("order_date", year)), tables.products
        )
    else:
        product_sales = totals.where("sold_in_year").withColumn(
            "total_sales", col("year_sales")
        )
    return _rank_product_names(product_sales, descending("total_sales"), k)


def top_margin_products(
    tables: RetailTables, k: int = 10, *, totals: DataFrame | None = None
) -> DataFrame:
    """Return the top `k` product names by total margin, including ties. Each product uses its own margin rate.

    Accepts precomputed `product_totals` as `totals`.
    """
    product_sales = (
        _aggregate_product_sales(tables.order_lines, tables.products)
        if totals is None
        else totals
    )
    product_margins = product_sales.withColumn(
        "total_margin", col("total_sales") * col("margin")
    )
    return _rank_product_names(product_margins, descending("total_margin"), k)


def bottom_products(
    tables: RetailTables, k: int = 5, *, totals: DataFrame | None = None
) -> DataFrame:
    """Return the bottom `k` product names by sales, including ties. Products that never sold are excluded.

    Accepts precomputed `product_totals` as `totals`.
    """
    product_sales = (
        _aggregate_product_sales(tables.order_lines, tables.products)
        if totals is None
        else totals
    )
    return _rank_product_names(product_sales, ascending("total_sales"), k)


def products_with_digits(tables: RetailTables, pattern: str = "[0-9]") -> DataFrame:
    """Return the product names that contain a match for the regex `pattern`, by default any ASCII digit."""
    return tables.products.where(col("prod_name").rlike(pattern)).select("prod_name")


def sales_concentration(
    tables: RetailTables, class_a_pct: Number = 80, class_b_pct: Number = 95
) -> DataFrame:
    """Return the ABC class and cumulative sales share, in descending sales order, of each product with positive sales.

    A product gets the first class whose threshold exceeds the combined share of all products with higher sales.
    """
    product_sales = _aggregate_product_sales(
        tables.order_lines, tables.products.select("prod_id")
    )
    positive_sales = stage(product_sales.where(col("total_sales") > 0), "product_sales")
    running_totals = with_prefix_sums(
        positive_sales, descending("total_sales"), col("total_sales")
    ).withColumn("all_sales", positive_sales.agg(F.sum("total_sales")).scalar())
    preceding_sales = col("total_ahead")
    grand_total = col("all_sales")
    sales_class = (
        when(preceding_sales * 100 < grand_total * decimal_lit(class_a_pct), "A")
        .when(preceding_sales * 100 < grand_total * decimal_lit(class_b_pct), "B")
        .otherwise("C")
    )
    cumulative_pct = (
        (preceding_sales + col("total_tied")).cast("double")
        / grand_total.cast("double")
        * 100
    )
    return running_totals.select(
        "prod_id",
        "total_sales",
        cumulative_pct.alias("cumulative_pct"),
        sales_class.alias("sales_class"),
    )

"""Entry points that run the retail analyses on a data directory.

Each docstring describes the default arguments. `k` is the maximum rank to return, including ties, and `status` is the
order status that marks a return. Amounts are computed as decimals and returned as doubles.
"""

from pyspark.sql import DataFrame, SparkSession

from tillframe.functions.arithmetic import cast_decimals_to_double
from tillframe.retail import (
    baskets,
    cohorts,
    customers,
    estimates,
    pricing,
    products,
    returns,
    scorecards,
    shipping,
)
from tillframe.retail.tables import RETURNED, RetailTables
from tillframe.sources.parquet import read_table
from tillframe.sources.specs import ORDER_LINES


def return_rate(
    spark: SparkSession, data_dir: str, status: str = RETURNED
) -> DataFrame:
    """Compute the fraction of orders that were returned."""
    return cast_decimals_to_double(
        returns.return_rate(RetailTables.read(spark, data_dir), status)
    )


def returned_sales(
    spark: SparkSession, data_dir: str, status: str = RETURNED
) -> DataFrame:
    """Compute the total sales value of returned orders."""
    return cast_decimals_to_double(
        returns.returned_sales(RetailTables.read(spark, data_dir), status)
    )


def top_returning_customers(
    spark: SparkSession, data_dir: str, k: int = 5, status: str = RETURNED
) -> DataFrame:
    """List the five customer names with the most lines in returned orders."""
    return returns.top_returning_customers(
        RetailTables.read(spark, data_dir), k, status
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order return rate of each sold product and of its category."""
    return cast_decimals_to_double(
        returns.product_return_rates(RetailTables.read(spark, data_dir))
    )


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the ten customer names with the highest sales."""
    return cast_decimals_to_double(
        customers.top_customers(RetailTables.read(spark, data_dir), k)
    )


def customer_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers with purchases by sales, overall and within their territory."""
    return cast_decimals_to_double(
        customers.customer_sales_rank(RetailTables.read(spark, data_dir))
    )


def all_category_buyers(
    spark: SparkSession, data_dir: str, categories: int = 3
) -> DataFrame:
    """Compute the percentage of buyers who bought from all three product categories."""
    return cast_decimals_to_double(
        customers.all_category_buyers(RetailTables.read(spark, data_dir), categories)
    )


def low_share_categories(
    spark: SparkSession, data_dir: str, max_pct: float = 10
) -> DataFrame:
    """List the categories that account for less than 10% of a customer's sales."""
    return cast_decimals_to_double(
        customers.low_share_categories(RetailTables.read(spark, data_dir), max_pct)
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by shared orders, with each group's size and sales."""
    return cast_decimals_to_double(
        customers.linked_customer_groups(RetailTables.read(spark, data_dir))
    )


def top_products_in_year(
    spark: SparkSession, data_dir: str, year: int = products.REPORT_YEAR, k: int = 5
) -> DataFrame:
    """List the five product names with the highest sales in 2011."""
    return cast_decimals_to_double(
        products.top_products_in_year(RetailTables.read(spark, data_dir), year, k)
    )


def top_margin_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the ten product names with the highest total margin."""
    return cast_decimals_to_double(
        products.top_margin_products(RetailTables.read(spark, data_dir), k)
    )


def bottom_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List the five product names with the lowest sales, excluding unsold products."""
    return cast_decimals_to_double(
        products.bottom_products(RetailTables.read(spark, data_dir), k)
    )


def products_with_digits(
    spark: SparkSession, data_dir: str, pattern: str = "[0-9]"
) -> DataFrame:
    """List the product names that contain a digit."""
    return products.products_with_digits(RetailTables.read(spark, data_dir), pattern)


def product_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cumulative share of sales and its ABC class."""
    return cast_decimals_to_double(
        products.sales_concentration(RetailTables.read(spark, data_dir))
    )


def price_gap_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total difference between amounts charged and list prices."""
    return cast_decimals_to_double(
        pricing.price_gap_total(RetailTables.read(spark, data_dir))
    )


def price_gap_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean amount charged with the mean list price, per region and manager."""
    return cast_decimals_to_double(
        pricing.price_gap_by_region(RetailTables.read(spark, data_dir))
    )


def line_price_exceptions(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """List the order lines that deviate from list price by more than 10% or can't be reconciled."""
    return cast_decimals_to_double(
        pricing.line_price_exceptions(RetailTables.read(spark, data_dir), tolerance)
    )


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping lead times and costs per year, ship mode and priority."""
    return shipping.shipping_performance(read_table(spark, data_dir, ORDER_LINES))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention and spend for each first-purchase-month cohort."""
    return cast_decimals_to_double(
        cohorts.cohort_retention(RetailTables.read(spark, data_dir))
    )


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, returns, sales, margin and sales share by product category."""
    return cast_decimals_to_double(
        scorecards.customer_scorecard(RetailTables.read(spark, data_dir))
    )


def manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare managers by year on customers, orders, sales, returns, margin and price gap."""
    return cast_decimals_to_double(
        scorecards.manager_scorecard(RetailTables.read(spark, data_dir))
    )


def shared_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer and product names that combine multiple ids in the rankings, with their sales."""
    return cast_decimals_to_double(
        scorecards.shared_name_audit(RetailTables.read(spark, data_dir))
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product pairs that were ordered together at least three times."""
    return baskets.product_pair_affinity(RetailTables.read(spark, data_dir))


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sets of product subcategories that occur together in at least 0.5% of orders."""
    return baskets.frequent_subcategory_sets(RetailTables.read(spark, data_dir))


def approx_buyers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders per product category and year, with subtotals."""
    return estimates.buyers_by_category(RetailTables.read(spark, data_dir))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers who buy from each combination of the three categories."""
    return estimates.category_overlap(RetailTables.read(spark, data_dir))


def approx_price_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the per-line price gap for each manager."""
    return estimates.price_gap_quantiles(RetailTables.read(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products on at least 0.1% of all order lines, with estimated line counts."""
    return estimates.find_heavy_hitter_products(
        read_table(spark, data_dir, ORDER_LINES)
    )

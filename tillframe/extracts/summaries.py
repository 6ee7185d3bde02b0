"""Summary aggregations: totals, averages, counts and pivots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, year

from tillframe.coffee.tables import COMPARED_YEARS, CoffeeTables, Years, compare_years
from tillframe.functions.arithmetic import precise_mean, cast_decimals_to_double
from tillframe.operators.totals import cross_tab, sum_by
from tillframe.retail.tables import RetailTables, sum_sales_by
from tillframe.sources.parquet import read_table
from tillframe.sources.specs import COFFEE_FACTS, COFFEE_MEASURES, ORDER_LINES


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their number of order lines."""
    lines_df = read_table(spark, data_dir, ORDER_LINES).where(
        col("order_id").isNotNull()
    )
    orders_df = lines_df.groupBy("order_id").agg(count("*").alias("line_count"))
    return orders_df.groupBy("line_count").agg(count("*").alias("order_count"))


def sales_by_area_and_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time coffee sales per area ID and product ID."""
    return cast_decimals_to_double(
        sum_by(
            read_table(spark, data_dir, COFFEE_FACTS),
            ["area_id", "product_id"],
            "act_sales",
        )
    )


def margin_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total margin per subcategory, as the sum of each product's sales times its margin."""
    tables = RetailTables.read(spark, data_dir)
    product_sales_df = sum_sales_by(tables.order_lines, "prod_id").join(
        tables.products, "prod_id"
    )
    total_margin = F.sum(col("total_sales") * col("margin")).alias("total_margin")
    return cast_decimals_to_double(
        product_sales_df.groupBy("subcategory").agg(total_margin)
    )


def mean_discount_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean discount per product ID, ignoring null discounts."""
    lines_df = read_table(spark, data_dir, ORDER_LINES)
    return cast_decimals_to_double(
        lines_df.groupBy("prod_id").agg(precise_mean("discount").alias("avg_discount"))
    )


def shipped_lines_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all order lines and those with a non-null ship date, per customer ID."""
    by_customer = read_table(spark, data_dir, ORDER_LINES).groupBy("cust_id")
    return by_customer.agg(
        count("*").alias("line_count"), count("ship_date").alias("shipped_lines")
    )


def coffee_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the grand totals of the five coffee measures."""
    return cast_decimals_to_double(
        sum_by(read_table(spark, data_dir, COFFEE_FACTS), [], *COFFEE_MEASURES)
    )


def sales_by_year_and_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retail sales per year and discount band (the discount rounded to one decimal place)."""
    group_keys = [
        year("order_date").alias("order_year"),
        F.round("discount", 1).alias("discount_band"),
    ]
    return cast_decimals_to_double(
        sum_by(read_table(spark, data_dir, ORDER_LINES), group_keys, "line_sales")
    )


def customer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of customer ID and purchased category."""
    return (
        RetailTables.read(spark, data_dir)
        .lines_with_product()
        .select("cust_id", "category")
        .distinct()
    )


def buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of customers per product ID."""
    lines_df = read_table(spark, data_dir, ORDER_LINES)
    return lines_df.groupBy("prod_id").agg(
        count_distinct("cust_id").alias("buyer_count")
    )


def mean_order_value_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per customer ID."""
    lines_df = read_table(spark, data_dir, ORDER_LINES).where(
        col("order_id").isNotNull()
    )
    orders_df = sum_by(lines_df, ["cust_id", "order_id"], "line_sales")
    return cast_decimals_to_double(
        orders_df.groupBy("cust_id").agg(
            precise_mean("line_sales").alias("avg_order_value")
        )
    )


def area_sales_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all-time sales per area ID into one column each for the Beans and Leaves product lines."""
    facts_df = CoffeeTables.read(spark, data_dir).facts_with_product()
    pivot_columns = {"beans_sales": "Beans", "leaves_sales": "Leaves"}
    return cast_decimals_to_double(
        cross_tab(facts_df, ["area_id"], "prod_line", pivot_columns, "act_sales")
    )


def area_sales_by_year(
    spark: SparkSession, data_dir: str, years: Years = COMPARED_YEARS
) -> DataFrame:
    """Pivot sales per area ID into two yearly columns. Both are null for an area with sales only in other years."""
    facts_df = read_table(spark, data_dir, COFFEE_FACTS)
    return cast_decimals_to_double(
        compare_years(facts_df, ["area_id"], "act_sales", years, "sales")
    )

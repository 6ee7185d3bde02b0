"""How many orders come back, what they were worth, and who and what is involved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc

from tillframe.functions.arithmetic import null_to_zero, ratio, sum_if
from tillframe.functions.ordering import descending
from tillframe.operators.joins import join_group_aggregates, lookup
from tillframe.operators.ranking import top_k_with_ties
from tillframe.operators.totals import sum_by
from tillframe.retail.tables import RETURNED, RetailTables, is_returned, sum_sales_by
from tillframe.sources.scratch import stage


def return_rate(tables: RetailTables, status: str = RETURNED) -> DataFrame:
    """One row: the fraction of all orders that were returned, counting orders without status or lines."""
    return tables.order_headers.agg(
        ratio(count_if(is_returned(status)), count("*"), 4).alias("frac_returned")
    )


def returned_totals(tables: RetailTables, status: str = RETURNED) -> DataFrame:
    """Per `cust_id`, known or not, the number of `returned_lines` and their `total_sales`."""
    returned = lookup(
        tables.order_lines, {"order_id": tables.returned_orders(status)}, "left_semi"
    )
    return sum_sales_by(returned, "cust_id", count("*").alias("returned_lines"))


def returned_sales(
    tables: RetailTables, status: str = RETURNED, *, totals: DataFrame | None = None
) -> DataFrame:
    """One row: the sales of all returned orders, null if there are none.

    Given the `returned_totals` for that status, it reads no lines.
    """
    if totals is None:
        totals = sum_sales_by(tables.order_lines, "order_id").join(
            tables.returned_orders(status), "order_id", "left_semi"
        )
    return totals.agg(F.sum("total_sales").alias("sales_returned"))


def top_returning_customers(
    tables: RetailTables,
    k: int = 5,
    status: str = RETURNED,
    *,
    totals: DataFrame | None = None
) -> DataFrame:
    """The customer names ranked at most `k` by their lines in returned orders. A return of three lines counts 3.

    Given the `returned_totals` for that status, it reads no lines.
    """
    per_customer = returned_totals(tables, status) if totals is None else totals
    per_name = sum_by(
        per_customer.join(tables.customers, "cust_id"), ["cust_name"], "returned_lines"
    )
    return top_k_with_ties(per_name, descending("returned_lines"), k).drop("rank")


def product_return_rates(tables: RetailTables) -> DataFrame:
    """Every sold product's share of returned orders, beside that of its category, where an order counts only once."""
    headers = tables.order_headers.select("order_id", is_returned().alias("returned"))
    lines = lookup(
        tables.order_lines, {"prod_id": tables.products, "order_id": headers}
    )
    order_in_category = ["category", "order_id", "returned"]
    order_of_product = [*order_in_category, "prod_id"]
    # One pass counts the orders of both levels. The rows of a whole category are those without a product.
    counts = (
        lines.groupingSets([order_of_product, order_in_category], *order_of_product)
        .agg(F.sum("line_sales").alias("sales"))
        .groupBy("category", "prod_id")
        .agg(
            count("*").alias("order_count"),
            count_if("returned").alias("returned_orders"),
            null_to_zero(sum_if(col("returned"), "sales")).alias("returned_sales"),
        )
    )
    rates = stage(
        counts.withColumn("return_rate", ratio("returned_orders", "order_count", 4)),
        "return_rates",
    )
    categories = rates.where(col("prod_id").isNull()).select(
        "category", col("return_rate").alias("category_rate")
    )
    # Stored by themselves, the categories are known to be few, so the products needn't be shuffled by category.
    categories = stage(categories, "category_rates")
    return join_group_aggregates(
        rates.where(col("prod_id").isNotNull()), categories, ["category"]
    ).select(
        "prod_id",
        "category",
        "order_count",
        "returned_orders",
        "return_rate",
        "category_rate",
        "returned_sales",
    )


def restated_returns(tables: RetailTables, new_headers: DataFrame) -> DataFrame:
    """Per month of ordering, the returned sales under the old and the new headers, and the lines that changed sides."""
    order_months = tables.order_lines.groupBy(
        "order_id", trunc("order_date", "month").alias("order_month")
    ).agg(F.sum("line_sales").alias("sales"), count("*").alias("lines"))
    for name, headers in (("before", tables.order_headers), ("after", new_headers)):
        returned = headers.where(is_returned()).select(
            "order_id", lit(True).alias(name)
        )
        order_months = order_months.join(returned, "order_id", "left")
    before = col("before").isNotNull()
    after = col("after").isNotNull()
    return order_months.groupBy("order_month").agg(
        null_to_zero(sum_if(before, "sales")).alias("returned_before"),
        null_to_zero(sum_if(after, "sales")).alias("returned_after"),
        null_to_zero(sum_if(before != after, "lines")).alias("lines_changed"),
    )

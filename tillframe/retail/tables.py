"""The five retail tables and the business definitions shared by all retail analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillframe.operators.joins import lookup
from tillframe.sources.specs import (
    CUSTOMERS,
    MANAGERS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
)
from tillframe.sources.table_set import TableSet, table_property

# Status of a returned order. Only an exact match counts.
RETURNED = "Returned"


def is_returned(status: str = RETURNED) -> Column:
    """Check whether a row's `status` marks a return. The result is never null."""
    return col("status").eqNullSafe(status)


def discounted_units() -> Column:
    """Return a line's billable quantity after its discount."""
    return col("qty") * (1 - col("discount"))


def list_price() -> Column:
    """Return a line's expected amount: unit price times discounted units, plus shipping. Null if any input is null."""
    return col("unit_price") * discounted_units() + col("ship_cost")


def sum_sales_by(lines: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute `total_sales` and any additional `aggregates` per `key`.

    Pre-aggregating before a join avoids skew by leaving one row per customer, product or order.
    """
    return lines.groupBy(key).agg(F.sum("line_sales").alias("total_sales"), *aggregates)


class RetailTables(TableSet):
    """Input tables for the retail analyses. All except `managers` grow with business volume.

    Customer and date are line-level attributes, so one order can have several of each. Lines are not deduplicated.
    """

    managers = table_property(MANAGERS)
    products = table_property(PRODUCTS)
    order_headers = table_property(ORDER_HEADERS)
    customers = table_property(CUSTOMERS)
    order_lines = table_property(ORDER_LINES)

    def returned_orders(self, status: str = RETURNED) -> DataFrame:
        """Select the ids of returned orders."""
        return self.order_headers.where(is_returned(status)).select("order_id")

    def lines_with_product(self, how: str = "inner") -> DataFrame:
        """Join order lines to products. Use `how="left"` to keep lines with no matching product."""
        return lookup(self.order_lines, {"prod_id": self.products}, how)

    def lines_with_product_and_customer(self) -> DataFrame:
        """Inner join order lines to products and customers."""
        return lookup(
            self.order_lines, {"prod_id": self.products, "cust_id": self.customers}
        )

    def with_manager(self, territory_totals: DataFrame) -> DataFrame:
        """Join territory totals to managers, dropping territories that have no manager."""
        return territory_totals.join(self.managers, "region_id")

"""Products and product types with the highest year-over-year growth in each market.

Each function takes a `sales` DataFrame with `market`, the product columns, `sale_date` and the measure. It can come
from `CoffeeTables.state_product_totals`, a streaming aggregate, or a mart snapshot. Do not pre-filter it to the
compared years: products with no data in either year have a null increase and must still be ranked (nulls first).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_first

from tillframe.coffee.tables import COMPARED_YEARS, Years, compare_years
from tillframe.functions.ordering import descending
from tillframe.operators.joins import semi_join
from tillframe.operators.ranking import top_k_with_ties


def _compute_yoy_increase(
    sales: DataFrame, keys: list[str], measure: str, years: Years, output_col: str
) -> DataFrame:
    totals = compare_years(sales, keys, measure, years, "total")
    return totals.select(*keys, (col("total_y1") - col("total_y0")).alias(output_col))


def top_growth_products(
    sales: DataFrame, years: Years = COMPARED_YEARS, k: int = 3
) -> DataFrame:
    """Return the top `k` product names per market by profit increase, including ties."""
    products = _compute_yoy_increase(
        sales, ["market", "prod_name"], "act_profit", years, "profit_increase"
    )
    return top_k_with_ties(
        products, descending("profit_increase"), k, ["market"], rank="market_rank"
    )


def top_growth_types(
    sales: DataFrame, years: Years = COMPARED_YEARS, k: int = 2
) -> DataFrame:
    """Return the top `k` product types per market by sales increase, including ties."""
    product_types = _compute_yoy_increase(
        sales, ["market", "prod_type"], "act_sales", years, "sales_increase"
    )
    return top_k_with_ties(
        product_types, descending("sales_increase"), k, ["market"], rank="market_rank"
    )


def growth_type_products(
    sales: DataFrame, product_types: DataFrame, years: Years = COMPARED_YEARS
) -> DataFrame:
    """Compute the sales change per product name within the selected (market, product type) pairs."""
    selected_sales = semi_join(sales, product_types, ["market", "prod_type"])
    products = _compute_yoy_increase(
        selected_sales,
        ["market", "prod_type", "prod_name"],
        "act_sales",
        years,
        "sales_increase",
    )
    return products.orderBy("market", "prod_type", desc_nulls_first("sales_increase"))

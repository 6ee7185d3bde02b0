"""Test every extract against hand-computed rows, using small tables that cover ties, nulls and rounding."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.building import make_fact, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tillframe.extracts import (
    combinations,
    figures,
    rankings,
    selections,
    stored,
    summaries,
)

DECEMBER = date(2012, 12, 31)
JANUARY = date(2013, 1, 1)

# Order 9 has no header and product 9 doesn't exist.
ORDER_LINES = [
    (
        1,
        1,
        1,
        "High",
        Decimal("0.05"),
        "Regular Air",
        DECEMBER,
        JANUARY,
        Decimal(1),
        2,
        Decimal("10.01"),
    ),
    (
        1,
        1,
        2,
        "high",
        Decimal("0.04"),
        None,
        DECEMBER,
        DECEMBER,
        None,
        0,
        Decimal("19.99"),
    ),
    (
        2,
        1,
        1,
        "Critical",
        Decimal("0.10"),
        None,
        JANUARY,
        None,
        Decimal(2),
        3,
        Decimal(40),
    ),
    (3, 2, 2, "Low", None, None, JANUARY, DECEMBER, Decimal(0), None, Decimal(30)),
    (9, None, 9, None, None, None, DECEMBER, None, None, 1, None),
    (None, None, 9, None, None, None, JANUARY, None, None, 1, Decimal(5)),
    (None, 2, 3, None, None, None, None, None, None, 1, Decimal(5)),
]

TABLES = {
    "order_lines": ORDER_LINES,
    "order_headers": [(1, " Returned"), (2, "returned"), (3, None), (4, "")],
    "products": [
        (1, "Desk X20", "Furniture", "Tables", None, 10, "0.125"),
        (2, "Desk x20", "Furniture", "Tables", None, 10, "0.5"),
        (3, "Pen X 20", None, None, None, 2, None),
        (4, None, "Furniture", "Chairs", None, None, "0.9"),
    ],
    "coffee_states": [(1, "Ash", "East"), (2, None, None)],
    "coffee_areas": [(1, 1), (2, 1), (3, 2), (4, 1)],
    "coffee_products": [(1, "Mint", "Tea", "Leaves"), (2, "Java", "Coffee", "Beans")],
    "coffee_facts": [
        make_fact(1, 2012, 1, act_sales=200, act_profit="-24.69", bud_profit=0),
        make_fact(1, 2013, 2, act_sales="2.5", act_profit=0, act_marketing=1),
        make_fact(2, 2013, 2, act_sales=205, act_profit=-41, bud_profit=-1),
        make_fact(2, 2013, 2, act_sales="-2.5", act_profit=-1, bud_profit=3),
        make_fact(3, 2011, 1, act_sales=0, act_profit=5),
        make_fact(4, 2012, 1),
        make_fact(None, None, 9, act_sales=8, act_profit=-2),
    ],
}

EXPECTED_ROWS = {
    stored.all_order_lines: ORDER_LINES,
    stored.declared_order_lines: ORDER_LINES,
    stored.saved_area_totals: [
        (1, "Ash", 202.5, -24.69),
        (2, "Ash", 202.5, -42.0),
        (3, None, 0.0, 5.0),
        (4, "Ash", None, None),
    ],
    stored.above_average_orders: [(2, 40.0)],
    selections.unplanned_losses: [(1, 1, date(2012, 6, 15), 200.0, -24.69, 0.0)],
    selections.orders_with_status: [(1, " Returned"), (2, "returned"), (4, "")],
    selections.urgent_lines: [
        (1, 1, 1, "High", "Regular Air"),
        (2, 1, 1, "Critical", None),
    ],
    selections.orders_mentioning_return: [(1, " Returned")],
    selections.products_with_model_code: [(1, "Desk X20")],
    selections.loss_making_areas: [
        (1, 202.5, -24.69),
        (2, 202.5, -42.0),
        (None, 8.0, -2.0),
    ],
    selections.above_average_products: [(1, 50.01), (2, 49.99)],
    selections.repeat_purchases: [(1, 1), (None, 9)],
    combinations.lines_with_status: [
        (1, 1, 1, 10.01, " Returned"),
        (1, 1, 2, 19.99, " Returned"),
        (2, 1, 1, 40.0, "returned"),
        (3, 2, 2, 30.0, None),
    ],
    combinations.sales_by_market_and_line: [
        ("East", "Leaves", 200.0, -24.69),
        ("East", "Beans", 205.0, -42.0),
        (None, "Leaves", 0.0, 5.0),
    ],
    combinations.months_of_loss_making_areas: [
        (1, date(2012, 6, 1), -24.69),
        (1, date(2013, 6, 1), 0.0),
        (2, date(2013, 6, 1), -42.0),
    ],
    combinations.customers_spending_more: [(1, 30.0, 40.0)],
    combinations.sales_per_order: [(110.0, 4, 27.5)],
    summaries.order_size_distribution: [(1, 3), (2, 1)],
    summaries.sales_by_area_and_product: [
        (1, 1, 200.0),
        (1, 2, 2.5),
        (2, 2, 202.5),
        (3, 1, 0.0),
        (4, 1, None),
        (None, 9, 8.0),
    ],
    summaries.margin_by_subcategory: [("Tables", 31.24625), (None, None)],
    summaries.mean_discount_by_product: [(1, 0.075), (2, 0.04), (3, None), (9, None)],
    summaries.shipped_lines_by_customer: [(1, 3, 2), (2, 2, 1), (None, 2, 0)],
    summaries.coffee_grand_totals: [(413.0, -63.69, 1.0, None, 2.0)],
    summaries.sales_by_year_and_discount: [
        (2012, 0.0, 19.99),
        (2012, 0.1, 10.01),
        (2012, None, None),
        (2013, 0.1, 40.0),
        (2013, None, 35.0),
        (None, None, 5.0),
    ],
    summaries.customer_categories: [(1, "Furniture"), (2, "Furniture"), (2, None)],
    summaries.buyers_per_product: [(1, 1), (2, 2), (3, 1), (9, 0)],
    summaries.mean_order_value_by_customer: [(1, 35.0), (2, 30.0), (None, None)],
    summaries.area_sales_by_line: [
        (1, 2.5, 200.0),
        (2, 202.5, None),
        (3, None, 0.0),
        (4, None, None),
    ],
    summaries.area_sales_by_year: [
        (1, 200.0, 2.5),
        (2, None, 202.5),
        (3, None, None),
        (4, None, None),
        (None, None, None),
    ],
    rankings.price_rank_in_category: [
        (1, "Furniture", 10.0, 1),
        (2, "Furniture", 10.0, 1),
        (4, "Furniture", None, 3),
        (3, None, 2.0, 1),
    ],
    rankings.line_sales_rank: [
        (9, None, 9, None, 1),
        (2, 1, 1, 40.0, 2),
        (3, 2, 2, 30.0, 3),
        (1, 1, 2, 19.99, 4),
        (1, 1, 1, 10.01, 5),
        (None, None, 9, 5.0, 6),
        (None, 2, 3, 5.0, 6),
    ],
    rankings.product_rank_in_market: [
        ("East", "Java", 205.0, 1),
        ("East", "Mint", 200.0, 2),
        (None, "Mint", 0.0, 1),
    ],
    rankings.lines_by_date_and_amount: [
        (DECEMBER, None, 9, None, 9),
        (DECEMBER, 19.99, 1, 1, 2),
        (DECEMBER, 10.01, 1, 1, 1),
        (JANUARY, 40.0, 2, 1, 1),
        (JANUARY, 30.0, 3, 2, 2),
        (JANUARY, 5.0, None, None, 9),
        (None, 5.0, None, 2, 3),
    ],
    rankings.largest_orders: [(2, 40.0), (1, 30.0)],
    rankings.top_areas_per_state: [
        ("Ash", 1, 202.5, 1),
        ("Ash", 2, 202.5, 1),
        (None, 3, 0.0, 1),
    ],
    figures.line_amounts: [
        (1, 1, 1, 9.01, 1.0),
        (1, 1, 2, None, None),
        (2, 1, 1, 38.0, 2.0),
        (3, 2, 2, 30.0, 0.0),
        (9, None, 9, None, None),
        (None, None, 9, None, None),
        (None, 2, 3, None, None),
    ],
    figures.lines_shipped_in_later_year: [(1, 1, 1, 2012, 2013)],
    figures.fact_margins: [
        (1, 1, date(2012, 6, 15), 200.0, -12.35),
        (1, 2, date(2013, 6, 15), 3.0, 0.0),
        (2, 2, date(2013, 6, 15), 205.0, -20.0),
        (2, 2, date(2013, 6, 15), -3.0, 40.0),
        (3, 1, date(2011, 6, 15), 0.0, None),
        (4, 1, date(2012, 6, 15), None, None),
        (None, 9, None, 8.0, -25.0),
    ],
    figures.area_profit_change: [
        (1, -24.69, 0.0, 100.0),
        (2, None, -42.0, None),
        (4, None, None, None),
    ],
    figures.line_list_prices: [
        (1, 1, 1, 20.0, 5.01),
        (1, 1, 2, None, None),
        (2, 1, 1, 29.0, 13.33),
        (3, 2, 2, None, None),
        (None, 2, 3, None, 5.0),
    ],
}

# Both top-N cutoffs fall on a tie.
QUERY_PARAMS = {
    rankings.largest_orders: {"n": 2},
    rankings.top_areas_per_state: {"n": 1},
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the extracts concurrently, since a single extract leaves most cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("extracts"), **TABLES)

    def run_extract(extract):
        return collect_rows(extract(spark, data_dir, **QUERY_PARAMS.get(extract, {})))

    with ThreadPoolExecutor(5) as pool:
        return {extract: pool.submit(run_extract, extract) for extract in EXPECTED_ROWS}


@pytest.mark.parametrize("extract", EXPECTED_ROWS)
def test_extract(results, extract):
    assert_same_rows(results[extract].result(), EXPECTED_ROWS[extract])


def test_lines_by_date_and_amount_is_sorted(results):
    assert (
        results[rankings.lines_by_date_and_amount].result()
        == EXPECTED_ROWS[rankings.lines_by_date_and_amount]
    )

"""Tests against hand-calculated results on small tables that cover ties, nulls and rounding."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.building import make_fact, make_order_line, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tillframe.registry import get_all_queries


def make_example_fact(area_id, product_id, year, *amounts):
    measure_cols = [
        "act_sales",
        "act_profit",
        "act_marketing",
        "bud_sales",
        "bud_profit",
    ]
    return make_fact(
        area_id, year, product_id, **dict(zip(measure_cols, amounts, strict=False))
    )


def make_example_product(prod_id, name, category, unit_price, margin):
    return prod_id, name, category, category, None, unit_price, margin


def make_example_order_line(order, customer, product, sales, year, qty=None):
    return make_order_line(
        order,
        customer,
        product,
        sales,
        order_date=f"{year}-12-31",
        qty=qty,
        discount="0.5",
        ship_cost=1,
    )


TABLES = {
    "coffee_states": [
        (1, "Ash", "East"),
        (2, "Elm", "East"),
        (3, None, "West"),
        (4, "Yew", "West"),
    ],
    "coffee_areas": [(1, 1), (2, 2), (3, 3), (4, 4), (5, 9)],
    "coffee_products": [
        (1, "Mint", "Tea", "Leaves"),
        (2, "Sage", "Tea", "Leaves"),
        (3, "Java", "Coffee", "Beans"),
    ],
    "coffee_facts": [
        make_example_fact(1, 1, 2012, 100, 30, 10, 100, 10),
        make_example_fact(1, 1, 2013, 300, 20, 10, 200, 10),
        make_example_fact(1, 2, 2013, 200, "48.76", 20),
        make_example_fact(1, 3, 2012, 200, None, 40),
        make_example_fact(2, 3, 2013, 600, "74.1", 60, 500, 4),
        make_example_fact(3, 1, 2012, 50, 40, 10, 0, "4.95"),
        make_example_fact(3, 1, 2012, 50, 40, 10, 0, "4.95"),
        make_example_fact(4, 3, 2011, 0, 5, None, 0, 1),
        make_example_fact(5, 1, 2013, 7),
    ],
    "managers": [(1, "East", "Ada"), (2, "East", "Ada"), (3, "West", "Ben")],
    "customers": [(1, "Kim", 1), (2, "Kim", 2), (3, "Lee", 3), (4, "Max", 3)],
    "products": [
        make_example_product(1, "Desk", "Furniture", 10, "0.125"),
        make_example_product(2, "Desk", "Furniture", 20, "0.5"),
        make_example_product(3, "Pen", None, 2, "0.5"),
        make_example_product(4, "Ink", None, None, None),
        make_example_product(5, "Unsold", None, 1, "0.9"),
    ],
    "order_headers": [(1, "Returned"), (2, "returned"), (3, None)],
    "order_lines": [
        make_example_order_line(1, 1, 1, "10.01", 2011, qty=2),
        make_example_order_line(2, 1, 1, "9.99", 2012),
        make_example_order_line(3, 2, 2, 20, 2011, qty=1),
        make_example_order_line(1, 3, 3, "30.01", 2011, qty=31),
        make_example_order_line(2, 4, 4, None, 2011, qty=1),
    ],
}

# Each entry is (query name, parameters, expected rows).
EXAMPLES = [
    ("states_over_budget", {"n": 2}, [("Ash", 78.76, 500.0), ("Elm", 70.1, 100.0)]),
    ("highest_margin_states", {"n": 3}, [("Yew", None), (None, 80.0), ("Ash", 12.35)]),
    (
        "highest_marketing_states",
        {"n": 3},
        [("Yew", None, None), (None, 20.0, 80.0), ("Ash", 10.0, 12.35)],
    ),
    (
        "least_marketed_products",
        {"n": 3, "k": 1},
        [("Ash", "Mint", 20.0), ("Ash", "Sage", 20.0), ("Yew", "Java", None)],
    ),
    (
        "top_growth_types",
        {"k": 1},
        [
            ("East", "Tea", 400.0, 1),
            ("East", "Coffee", 400.0, 1),
            ("West", "Tea", None, 1),
            ("West", "Coffee", None, 1),
        ],
    ),
    (
        "growth_type_products",
        {"k": 1},
        [
            ("East", "Coffee", "Java", 400.0),
            ("East", "Tea", "Sage", None),
            ("East", "Tea", "Mint", 200.0),
            ("West", "Coffee", "Java", None),
            ("West", "Tea", "Mint", None),
        ],
    ),
    (
        "area_product_year_pivot",
        {},
        [
            (1, "Mint", 30.0, 20.0, -10.0, 1),
            (1, "Sage", None, 48.76, None, 2),
            (1, "Java", None, None, None, 2),
            (2, "Java", None, 74.1, None, 1),
            (3, "Mint", 80.0, None, None, 1),
            (4, "Java", None, None, None, 1),
            (5, "Mint", None, None, None, 1),
        ],
    ),
    (
        "area_profit_bridge",
        {},
        [
            (1, 30.0, 48.76, 0.0, 0.0, -10.0, 68.76),
            (2, 0.0, 74.1, 0.0, 0.0, 0.0, 74.1),
            (3, 80.0, 0.0, -80.0, 0.0, 0.0, 0.0),
        ],
    ),
    (
        "area_budget_year_to_date",
        {},
        [
            (1, date(2012, 6, 1), 300.0, 100.0, 300.0, 100.0, 200.0),
            (1, date(2013, 6, 1), 500.0, 200.0, 500.0, 200.0, 150.0),
            (2, date(2013, 6, 1), 600.0, 500.0, 600.0, 500.0, 20.0),
            (3, date(2012, 6, 1), 100.0, 0.0, 100.0, 0.0, None),
            (4, date(2011, 6, 1), 0.0, 0.0, 0.0, 0.0, None),
            (5, date(2013, 6, 1), 7.0, None, 7.0, None, None),
        ],
    ),
    ("coffee_repeated_postings", {}, [(3, 2, 1, 50.0, 40.0)]),
    (
        "coffee_join_loss_audit",
        {},
        [
            (2011, "matched", 1, 0.0, 5.0),
            (2012, "matched", 4, 400.0, 110.0),
            (2013, "matched", 3, 1100.0, 142.86),
            (2013, "no_state", 1, 7.0, None),
        ],
    ),
    (
        "price_gap_by_region",
        {},
        [("West", "Ben", 30.01, 32.0, -6.22), ("East", "Ada", 13.33, 11.0, 21.21)],
    ),
    (
        "top_products_in_year",
        {"k": 2},
        [(1, "Ink", None), (2, "Desk", 30.01), (2, "Pen", 30.01)],
    ),
    (
        "top_margin_products",
        {},
        [(1, "Ink", None), (2, "Pen", 15.005), (3, "Desk", 12.5)],
    ),
    ("bottom_products", {}, [(1, "Pen", 30.01), (2, "Desk", 40.0), (3, "Ink", None)]),
    (
        "product_return_rates",
        {},
        [
            (1, "Furniture", 2, 1, 0.5, 0.3333, 10.01),
            (2, "Furniture", 1, 0, 0.0, 0.3333, 0.0),
            (3, None, 1, 1, 1.0, 0.5, 30.01),
            (4, None, 1, 0, 0.0, 0.5, 0.0),
        ],
    ),
    (
        "customer_sales_rank",
        {},
        [
            (4, 3, None, 1, 1),
            (3, 3, 30.01, 2, 2),
            (1, 1, 20.0, 3, 1),
            (2, 2, 20.0, 3, 1),
        ],
    ),
    (
        "shared_name_audit",
        {},
        [("customers", "Kim", 2, 40.0, 20.0), ("products", "Desk", 2, 40.0, 20.0)],
    ),
    (
        "customer_scorecard",
        {},
        [
            (1, 2, 1, 20.0, 9.99, 2.5, 0.0, 100.0, 0.0),
            (2, 1, 0, 20.0, 20.0, 10.0, 0.0, 100.0, 0.0),
            (3, 1, 1, 30.01, 0.0, 15.005, 0.0, 0.0, 0.0),
            (4, 1, 0, 0.0, 0.0, 0.0, None, None, None),
        ],
    ),
    (
        "manager_scorecard",
        {},
        [
            (1, 2011, "Ada", 1, 1, 10.01, 10.01, 1.25125, -0.99, 3),
            (2, 2011, "Ada", 1, 1, 20.0, None, 10.0, 9.0, 2),
            (3, 2011, "Ben", 2, 2, 30.01, 30.01, 15.005, -1.99, 1),
            (1, 2012, "Ada", 1, 1, 9.99, None, 1.24875, None, 1),
        ],
    ),
    (
        "coffee_hierarchy_scorecard",
        {},
        [
            ("total", None, None, None, 1500.0, 17.19, 10.67, 222.96, None),
            ("market", "East", None, None, 1400.0, 12.35, 10.0, 148.86, 93.33),
            ("market", "West", None, None, 100.0, 85.0, 20.0, 74.1, 6.67),
            ("state", "East", "Ash", None, 800.0, 12.35, 10.0, 78.76, 57.14),
            ("state", "East", "Elm", None, 600.0, 12.35, 10.0, 70.1, 42.86),
            ("state", "West", None, None, 100.0, 80.0, 20.0, 70.1, 100.0),
            ("state", "West", "Yew", None, 0.0, None, None, 4.0, 0.0),
            ("area", "East", "Ash", 1, 800.0, 12.35, 10.0, 78.76, 100.0),
            ("area", "East", "Elm", 2, 600.0, 12.35, 10.0, 70.1, 100.0),
            ("area", "West", None, 3, 100.0, 80.0, 20.0, 70.1, 100.0),
            ("area", "West", "Yew", 4, 0.0, None, None, 4.0, None),
        ],
    ),
    ("return_rate", {"status": "returned"}, [(0.3333,)]),
    (
        "top_returning_customers",
        {"k": 1, "status": "returned"},
        [("Kim", 1), ("Max", 1)],
    ),
    (
        "customer_cohort_retention",
        {},
        [
            (date(2011, 12, 1), 0, 4, 4, 1.0, 60.02, 60.02),
            *[
                (date(2011, 12, 1), offset, 4, 0, 0.0, 0.0, 60.02)
                for offset in range(1, 12)
            ],
            (date(2011, 12, 1), 12, 4, 1, 0.25, 9.99, 70.01),
        ],
    ),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the example queries concurrently, since a single query leaves most cores idle."""
    data_dir = write_tables(tmp_path_factory.mktemp("examples"), **TABLES)
    queries = get_all_queries()

    def run_query(name, parameters):
        return collect_rows(queries[name](spark, data_dir, **parameters))

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_query, name, parameters)
            for name, parameters, _ in EXAMPLES
        }


@pytest.mark.parametrize(
    "name, rows", [pytest.param(name, rows, id=name) for name, _, rows in EXAMPLES]
)
def test_query_returns_expected_rows(results, name, rows):
    assert_same_rows(results[name].result(), rows)


def test_streaks_span_year_boundaries_and_break_at_gaps_and_ties(spark, tables):
    profits = {
        "2012-11": -3,
        "2012-12": -2,
        "2013-01": -2,
        "2013-02": -1,
        "2013-03": -5,
        "2013-04": -5,
        "2013-06": -5,
    }
    facts = [
        make_fact(
            1, 2013, sale_date=f"{month}-09", act_profit=profits[month], bud_profit=-1
        )
        for month in profits
    ]
    streaks = get_all_queries()["area_budget_miss_streaks"](
        spark, tables(coffee_areas=[(1,)], coffee_facts=facts)
    )
    assert collect_rows(streaks) == [(1, date(2012, 11, 1), date(2013, 1, 1), 3, 4.0)]


def test_shipping_time_percentiles_use_nearest_rank(spark, tables):
    ship_dates = [
        *["2012-01-03"] * 10,
        *["2012-01-04"] * 9,
        "2012-01-14",
        "2012-01-01",
        None,
    ]
    lines = [
        make_order_line(1, 1, 1, order_date="2012-01-02", ship_date=ship_date)
        for ship_date in ship_dates
    ]
    performance = get_all_queries()["shipping_performance"](
        spark, tables(order_lines=lines)
    )
    assert collect_rows(performance) == [(2012, None, None, 22, 1, 1, 2.0, 1, 2, None)]

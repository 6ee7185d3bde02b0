"""Tests for the retail queries and data quality checks, using hand-computed expected results."""

from tests.building import make_order_line
from tests.by_hand import merge_overlapping_sets
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tillframe.quality import queries as checks
from tillframe.retail import queries
from tillframe.sources.specs import CATEGORIES

ONE_PRODUCT_PER_CATEGORY = [
    (key, "Pen", category) for key, category in enumerate(CATEGORIES)
]


def test_returned_status_requires_exact_match(spark, tables):
    data_dir = tables(
        order_headers=[(1, "Returned"), (2, "returned"), (3, None)],
        order_lines=[make_order_line(2, 1, 1, 5)],
    )
    assert collect_rows(queries.return_rate(spark, data_dir)) == [(0.3333,)]
    assert collect_rows(queries.returned_sales(spark, data_dir)) == [(None,)]


def test_returned_lines_are_aggregated_by_customer_name(spark, tables):
    data_dir = tables(
        customers=[(1, "Ash"), (2, "Ash")],
        order_headers=[(1, "Returned"), (2, "Returned")],
        order_lines=[make_order_line(1, 1, 1)] * 3 + [make_order_line(2, 2, 1)],
    )
    assert collect_rows(queries.top_returning_customers(spark, data_dir)) == [
        ("Ash", 4)
    ]


def test_all_category_buyers_excludes_customers_without_order_lines(spark, tables):
    data_dir = tables(
        customers=[(1, "Ash"), (2, "Elm"), (3, "Fir")],
        products=ONE_PRODUCT_PER_CATEGORY,
        order_lines=[make_order_line(1, 1, product) for product in range(3)]
        + [make_order_line(2, 2, product) for product in (0, 1, 1)],
    )
    assert collect_rows(queries.all_category_buyers(spark, data_dir)) == [(50,)]


def test_category_shares_are_rounded_and_include_unknown_products_in_total(
    spark, tables
):
    sales_by_product = {0: "99.94", 1: "99.95", 99: "800.11"}
    data_dir = tables(
        customers=[(1, "Ash"), (2, None)],
        products=ONE_PRODUCT_PER_CATEGORY,
        order_lines=[
            make_order_line(1, customer, product, sales)
            for customer in (1, 2)
            for product, sales in sales_by_product.items()
        ],
    )
    assert collect_rows(queries.low_share_categories(spark, data_dir)) == [
        ("Ash", CATEGORIES[0], 99.94, 9.99)
    ]


def test_price_gap_total_includes_sales_of_lines_without_list_price(spark, tables):
    data_dir = tables(
        products=[{"prod_id": 1, "unit_price": 50}],
        order_lines=[
            make_order_line(1, 1, 1, 100, qty=2, discount="0.15", ship_cost=5),
            make_order_line(2, 1, 1, 50, qty=1, ship_cost=0),
        ],
    )
    assert collect_rows(queries.price_gap_total(spark, data_dir)) == [(60,)]


def test_price_gap_of_exactly_ten_percent_is_not_flagged(spark, tables):
    charged_amounts = [110, "110.01", 90, "89.99", None]
    lines = [
        make_order_line(order, 1, 1, sales, qty=1, discount=0, ship_cost=0)
        for order, sales in enumerate(charged_amounts)
    ]
    data_dir = tables(
        products=[{"prod_id": 1, "unit_price": 100}],
        order_lines=[*lines, make_order_line(5, 1, 99)],
    )
    assert_same_rows(
        queries.line_price_exceptions(spark, data_dir).select("order_id", "reason"),
        [
            (1, "overcharged"),
            (3, "undercharged"),
            (4, "no_amount"),
            (5, "no_list_price"),
        ],
    )


def test_products_with_digits_matches_only_ascii_and_keeps_duplicate_names(
    spark, tables
):
    data_dir = tables(
        products=list(enumerate(["x7", "x7", "d", None, "", "a\n1", "٣", "７", "½"]))
    )
    assert_same_rows(
        queries.products_with_digits(spark, data_dir), [("x7",), ("x7",), ("a\n1",)]
    )


def test_abc_class_ends_at_cumulative_share_threshold(spark, tables):
    data_dir = tables(
        products=[(key,) for key in range(7)],
        order_lines=[
            make_order_line(1, 1, product, sales)
            for product, sales in enumerate([40, 40, 15, 3, 2, 0, -5])
        ],
    )
    assert_same_rows(
        queries.product_sales_concentration(spark, data_dir).drop("total_sales"),
        [
            (0, 80.0, "A"),
            (1, 80.0, "A"),
            (2, 95.0, "B"),
            (3, 98.0, "C"),
            (4, 100.0, "C"),
        ],
    )


def test_itemset_at_exactly_min_support_is_frequent(spark, tables):
    baskets = [(0, 1)] * 7 + [(0, 2)] * 6 + [(3,)] * 1387
    data_dir = tables(
        products=[
            {"prod_id": key, "subcategory": name}
            for key, name in enumerate(["b", "Z", "c", "d"])
        ],
        order_lines=[
            make_order_line(order, 1, product)
            for order, products in enumerate(baskets)
            for product in products
        ],
    )
    result = queries.frequent_subcategory_sets(spark, data_dir).select(
        "subcategories", "basket_count"
    )
    assert_same_rows(result, [("b", 13), ("Z", 7), ("Z|b", 7), ("d", 1387)])


def test_unknown_customers_and_null_order_ids_do_not_link_customers(spark, tables):
    order_customer_pairs = [
        (1, 3),
        (1, 2),
        (2, 2),
        (2, 1),
        (3, 1),
        (3, 99),
        (4, 99),
        (4, 4),
        (None, 4),
        (None, 5),
    ]
    data_dir = tables(
        customers=[(key,) for key in range(1, 7)],
        order_lines=[make_order_line(*pair, 1, 10) for pair in order_customer_pairs],
    )
    assert_same_rows(
        queries.linked_customer_groups(spark, data_dir),
        [
            (1, 1, 3, 50.0),
            (2, 1, 3, 50.0),
            (3, 1, 3, 50.0),
            (4, 4, 1, 20.0),
            (5, 5, 1, 10.0),
            (6, 6, 1, None),
        ],
    )


def test_linked_customer_groups_match_reference(spark, sample_dir):
    join_sql = "customers LEFT JOIN order_lines USING (cust_id)"
    sales = dict(
        run_sql(
            sample_dir, f"SELECT cust_id, sum(line_sales) FROM {join_sql} GROUP BY ALL"
        )
    )
    buyers_per_order = run_sql(
        sample_dir,
        f"SELECT list(cust_id) FROM {join_sql} WHERE order_id IS NOT NULL GROUP BY order_id",
    )
    expected = []
    for group in merge_overlapping_sets(
        [
            *[buyers for (buyers,) in buyers_per_order],
            *[[customer] for customer in sales],
        ]
    ):
        amounts = [sales[customer] for customer in group if sales[customer] is not None]
        expected += [
            (customer, min(group), len(group), float(sum(amounts)) if amounts else None)
            for customer in group
        ]
    assert_same_rows(queries.linked_customer_groups(spark, sample_dir), expected)


def test_nulls_pass_all_checks_except_primary_key(spark, tables):
    data_dir = tables(
        managers=[(1, None, "é" * 5), (2, "east", "é" * 6), (3, "", None)],
        customers=[
            {"cust_id": 1, "zip": -99999},
            {"cust_id": 2, "region_id": -(2**63), "zip": 100000},
        ],
        order_lines=[make_order_line(None, 1, None)],
    )
    assert collect_rows(checks.check_primary_key(spark, data_dir)) == [
        ("order_lines", None, 1, None, 1)
    ]
    assert collect_rows(checks.check_foreign_key(spark, data_dir)) == [
        ("customers", "region_id", -(2**63), None, 2, None)
    ]
    assert collect_rows(checks.check_domain(spark, data_dir)) == [
        ("managers", "region", 2, "east")
    ]
    assert_same_rows(
        checks.check_declared_sizes(spark, data_dir),
        [
            ("managers", "manager", 2, 12, 10),
            ("customers", "region_id", 2, 19, 1),
            ("customers", "zip", 2, 6, 5),
        ],
    )

"""Test feed runs, change history, archiving, deletes and report requests against hand-computed results."""

from datetime import date
from pathlib import Path

import pytest

from tests.building import make_order_line, record
from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import stop_at_commit
from tillframe.plans import feeds
from tillframe.plans.archive import retail_archive_purge
from tillframe.plans.cascade import product_delete_blockers
from tillframe.plans.report_requests import report_request_run
from tillframe.plans.retail_feeds import retail_feed_run
from tillframe.sources.versions import VersionedOutput

PREVIOUS_YEAR_MAP = {"2012": "2011", "2013": "2012"}

# String replacements that adapt each analysis's SQL to the parameters of its standard report request.
SQL_REPLACEMENTS = {
    "areas_above_state_avg": {"2013": "2012", "total * 11": "total * 40"},
    "high_margin_products": {"> 15": "> 25"},
    "declining_products": {**PREVIOUS_YEAR_MAP, "LIMIT 5": "LIMIT 20"},
    "areas_over_budget": {"LIMIT 5": "LIMIT 8", " 20": " 10", " 15": " 5"},
    "top_growth_products": {**PREVIOUS_YEAR_MAP, "<= 3": "<= 5"},
    "low_margin_areas": {"LIMIT 5": "LIMIT 10", "< 25": "< 20"},
    "weak_area_sales_change": PREVIOUS_YEAR_MAP,
    "returned_sales": {"Returned": "Cancelled"},
    "top_customers": {"<= 10": "<= 50"},
    "low_share_categories": {"< 10": "< 5"},
    "top_products_in_year": {"2011": "2013", "<= 5": "<= 20"},
    "products_with_digits": {"[0-9]": "[0-9]{3}"},
}


def test_customers_are_inserted_or_rejected_with_first_failed_check(
    spark, tables, output_dir
):
    cases = [
        ({"cust_id": 2, "zip": 100_000, "segment": "Other"}, "bad_value"),
        ({"segment": "consumer"}, "domain"),
        ({"region_id": 9}, "null_key"),
        ({"cust_id": 1, "region_id": 9}, "orphan"),
        ({"cust_id": 1}, "duplicate_key"),
        ({"cust_id": 2, "cust_name": "", "region_id": 1}, "inserted"),
        ({"cust_id": 2, "cust_name": "Elm"}, "duplicate_key"),
    ]
    feed = [
        record(record_id, 20 - record_id, row)
        for record_id, (row, _) in enumerate(cases)
    ]
    data_dir = tables(managers=[(1,)], customers=[(1, "Ash")], customer_feed=feed * 2)
    outcomes = feeds.customer_feed_insert(spark, data_dir, output_dir)
    assert_same_rows(
        outcomes,
        [
            (record_id, row.get("cust_id"), outcome)
            for record_id, (row, outcome) in enumerate(cases)
        ],
    )
    customers = VersionedOutput(spark, output_dir).read("customers")
    assert_same_rows(customers.select("cust_id", "cust_name"), [(1, "Ash"), (2, None)])


def test_history_skips_unchanged_records_and_keeps_last_change_per_day(spark, tables):
    changes = [
        (1, 2, "Ash"),
        (1, 3, "Oak"),
        (1, 3, "Elm"),
        (1, 4, "x" * 36),
        (1, 5, "Ash"),
        (2, 6, ""),
    ]
    feed = [
        record(record_id, day, {"cust_id": key, "cust_name": name})
        for record_id, (key, day, name) in enumerate(changes)
    ]
    history = feeds.customer_history(
        spark, tables(customers=[(1, "Ash")], customer_feed=feed)
    )
    jan_3, jan_5, jan_6 = (date(2014, 1, day) for day in (3, 5, 6))
    assert_same_rows(
        history.select("cust_id", "version_no", "cust_name", "valid_from", "valid_to"),
        [
            (1, 1, "Ash", None, jan_3),
            (1, 2, "Elm", jan_3, jan_5),
            (1, 3, "Ash", jan_5, None),
            (2, 1, None, jan_6, None),
        ],
    )


def test_order_line_blocks_entire_product_delete_but_not_order_delete(
    spark, tables, output_dir
):
    data_dir = tables(
        products=[
            {"prod_id": 1, "margin": "0.199"},
            {"prod_id": 2, "margin": "0.2"},
            {"prod_id": 3, "margin": 0},
        ],
        order_headers=[(1, "cancelled"), (2, "Cancelled"), (3, None)],
        order_lines=[
            make_order_line(1, None, 1),
            make_order_line(1, None, 1),
            make_order_line(3, 1, 2),
        ],
    )
    assert (
        collect_rows(product_delete_blockers(spark, data_dir, output_dir))
        == [("products", 1, None, 1)] * 2
    )
    assert not Path(output_dir, "products").exists()
    remaining_headers = VersionedOutput(spark, f"{output_dir}/order_headers").read(
        "order_headers"
    )
    assert_same_rows(remaining_headers, [(1, "cancelled"), (3, None)])


def test_purge_either_retains_or_archives_each_row(spark, tables, output_dir):
    expired_line = make_order_line(1, 1, 9, order_date="2011-12-31")
    data_dir = tables(
        order_headers=[(1,), (2,), (3,)],
        customers=[(1,)],
        order_lines=[
            expired_line,
            expired_line,
            make_order_line(2, 1, 9, order_date="2012-01-01"),
            make_order_line(2, 1, None),
        ],
    )
    with stop_at_commit(output_dir):
        retail_archive_purge(spark, data_dir, output_dir)
    output = VersionedOutput(spark, output_dir)
    assert output.current() is None
    outcomes = retail_archive_purge(spark, data_dir, output_dir)
    assert_same_rows(
        outcomes, [("order_headers", 1, 2, 0, True), ("customers", 1, 2, 2, False)]
    )
    for table, retained_ids, archived_ids in (
        ("order_lines", [2, 2], [1, 1]),
        ("order_headers", [2, 3], [1]),
    ):
        for name, expected_ids in (
            (table, retained_ids),
            (f"{table}_archive", archived_ids),
        ):
            assert (
                sorted(row.order_id for row in output.read(name).collect())
                == expected_ids
            )


def test_feed_run_recovers_orphaned_lines_with_late_arriving_parents(
    spark, tables, output_dir
):
    data_dir = tables(
        managers=[(1,), (2, "North")],
        products=[(1,)],
        order_headers=[(1,), (2,)],
        customers=[(1, "Ash", 1), (2, "Elm", 2)],
        order_lines=[
            make_order_line(1, 1, 1, 1),
            make_order_line(1, 2, 1, 2),
            make_order_line(1, 2, 1, 4),
            make_order_line(3, 1, 1, 8),
            make_order_line(1, 3, 1, 16),
        ],
        customer_feed=[
            record(1, 1, {"cust_id": 2, "region_id": 1}),
            record(2, 1, {"cust_id": 3, "region_id": 2}),
        ],
        order_status_feed=[
            record(1, 1, {"order_id": 2}),
            record(2, 1, {"order_id": 3}),
        ],
        order_line_feed=[
            record(1, 1, make_order_line(3, 1, 1, "32")),
            record(2, 1, make_order_line(3, 2, 1, "64")),
        ],
    )
    with stop_at_commit(f"{output_dir}/tables"):
        retail_feed_run(spark, data_dir, output_dir)
    sales_by_origin = {
        "managers": {"loaded": None},
        "products": {"loaded": None},
        "order_headers": {"loaded": None, "updated": None, "inserted": None},
        "customers": {"loaded": None, "inserted": None},
        "order_lines": {
            "loaded": 1.0,
            "recovered": 2.0,
            "updated": 32.0,
            "inserted": 64.0,
        },
    }
    expected = [
        (table, origin, 1, sales)
        for table in sales_by_origin
        for origin, sales in sales_by_origin[table].items()
    ]
    assert_same_rows(retail_feed_run(spark, data_dir, output_dir), expected)
    output = VersionedOutput(spark, f"{output_dir}/tables")
    rejected = output.read("order_lines_rejected").select("line_sales", "reason")
    assert_same_rows(rejected, [(4, "duplicate_key"), (16, "orphan")])
    assert collect_rows(
        output.read("customer_feed_rejected").select("cust_id", "reason")
    ) == [(3, "orphan")]


@pytest.mark.parametrize(
    "second",
    [
        '{"analysis": "top_customer"}',
        '{"analysis": "top_customers", "parameters": {"n": 1}}',
        '{"analysis": "return_rate"}',
    ],
)
def test_invalid_report_request_fails_before_writing_output(
    spark, sample_dir, output_dir, second
):
    with pytest.raises(ValueError):
        report_request_run(
            spark, sample_dir, output_dir, f'[{{"analysis": "return_rate"}}, {second}]'
        )
    assert not Path(output_dir).exists()

"""Tests for streaming queries: restarts, late data and retractions."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.building import append_file, make_fact, make_order_line, record, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tillframe.coffee.tables import CoffeeTables
from tillframe.retail.tables import RetailTables
from tillframe.sources.specs import (
    COFFEE_FACTS,
    ORDER_LINE_FEED,
    ORDER_LINES,
    ORDER_STATUS_FEED,
)
from tillframe.streaming import orders, queries, totals
from tillframe.streaming.runtime import read_stream, replay, start


def test_rejects_existing_output_without_checkpoint(spark, awkward_dir, output_dir):
    Path(output_dir, "totals").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no checkpoint"):
        queries.stream_state_month_budget(spark, awkward_dir, output_dir)


def test_replay_splits_single_file_into_batches_only_once(spark, tables, output_dir):
    data_dir = tables(order_lines=[make_order_line(1, 1, 1)] * 8)
    batch_sizes = []
    for _ in range(2):
        stream = replay(spark, data_dir, ORDER_LINES, output_dir)
        start(
            stream,
            output_dir,
            lambda batch, _: batch_sizes.append(batch.count()),
            interval=None,
        ).awaitTermination()
    assert sorted(batch_sizes) == [2, 3, 3]

    write_tables(Path(data_dir), order_lines=[make_order_line(2, 2, 2)])
    with pytest.raises(ValueError, match="changed"):
        replay(spark, data_dir, ORDER_LINES, output_dir)


def test_replay_reads_directory_in_place_and_picks_up_new_files(
    spark, tmp_path, output_dir
):
    batch_sizes = []

    def process_available_files():
        stream = replay(spark, str(tmp_path), ORDER_LINES, output_dir)
        start(
            stream,
            output_dir,
            lambda batch, _: batch_sizes.append(batch.count()),
            interval=None,
        ).awaitTermination()

    for _ in range(6):
        append_file(tmp_path, ORDER_LINES, [make_order_line(1, 1, 1)])
    process_available_files()
    append_file(tmp_path, ORDER_LINES, [make_order_line(1, 1, 1)])
    process_available_files()
    assert batch_sizes == [2, 2, 2, 1] and not Path(output_dir, "replay").exists()


def test_running_query_removes_outranked_products(spark, tables, tmp_path, output_dir):
    dimensions_dir = tables(
        coffee_states=[(1, "Alder", "North")],
        coffee_areas=[(1, 1)],
        coffee_products=[(n, f"P{n}") for n in range(4)],
    )
    initial_facts = [
        make_fact(1, year, n, act_profit=n * (year - 2012))
        for n in range(4)
        for year in (2012, 2013)
    ]
    append_file(tmp_path, COFFEE_FACTS, initial_facts)
    facts_stream = read_stream(spark, str(tmp_path), COFFEE_FACTS, files_per_batch=1)
    coffee_tables = CoffeeTables.read(spark, dimensions_dir)
    query = totals.start_top_growth_products(
        facts_stream, coffee_tables, output_dir, interval="0 seconds"
    )

    def get_top_products():
        query.processAllAvailable()
        return [
            row.prod_name
            for row in totals.read_report(spark, output_dir)
            .orderBy("market_rank")
            .collect()
        ]

    try:
        assert get_top_products() == ["P3", "P2", "P1"]
        append_file(
            tmp_path,
            COFFEE_FACTS,
            [{**make_fact(1, 2012, 3, act_profit=50), "posted_at": "2020-01-01"}],
        )
        assert get_top_products() == ["P2", "P1", "P0"]
    finally:
        query.stop()


def test_late_and_redelivered_records_do_not_overwrite_newer_version(
    spark, tables, tmp_path, output_dir
):
    parent_tables = RetailTables.read(
        spark, tables(order_headers=[(1,)], customers=[(1,)], products=[(1,)])
    )
    latest = record(5, 20, make_order_line(1, 1, 1, "20"))
    invalid = record(6, 25, make_order_line(1, 1, 1, "n/a"))
    for batch in (
        [latest, latest, invalid],
        [record(7, 1, make_order_line(1, 1, 1, "1")), latest, invalid],
    ):
        append_file(tmp_path, ORDER_LINE_FEED, batch)
        feed = read_stream(spark, str(tmp_path), ORDER_LINE_FEED, files_per_batch=1)
        orders.start_order_line_intake(
            feed, parent_tables, output_dir
        ).awaitTermination()
    lines_df = orders.get_current_lines_table(spark, output_dir).read()
    assert collect_rows(
        lines_df.select("record_id", "line_sales", "version_count")
    ) == [(5, 20, 2)]
    rejected_df = orders.get_rejected_records_table(spark, output_dir).read()
    assert collect_rows(rejected_df.select("record_id", "line_sales", "reason")) == [
        (6, "n/a", "bad_value")
    ]


def test_returns_match_late_order_lines_and_can_be_retracted(
    spark, tmp_path, output_dir
):
    def make_status_record(record_id, day, order_id, status):
        return record(record_id, day, {"order_id": order_id, "status": status})

    def process_batch(statuses, lines):
        append_file(tmp_path, ORDER_STATUS_FEED, statuses)
        append_file(tmp_path, ORDER_LINES, lines)
        streams = [
            read_stream(spark, str(tmp_path), spec, 1)
            for spec in (ORDER_STATUS_FEED, ORDER_LINES)
        ]
        orders.start_returned_sales(*streams, output_dir).awaitTermination()
        return orders.read_returned_orders(spark, output_dir)

    first_df = process_batch(
        [
            make_status_record(1, 5, 1, "Returned"),
            make_status_record(2, 5, 2, "Returned"),
        ],
        [make_order_line(1, 1, 1, 10), make_order_line(3, 1, 1)],
    )
    assert collect_rows(first_df) == [(1, date(2014, 1, 5), 1, 10)]
    later_statuses = [
        make_status_record(3, 5, 1, None),
        make_status_record(4, 4, 2, "Open"),
        make_status_record(5, 9, 3, "Returned"),
    ]
    second_df = process_batch(later_statuses, [make_order_line(2, 1, 1, 7)] * 2)
    assert_same_rows(
        second_df, [(2, date(2014, 1, 5), 2, 14), (3, date(2014, 1, 9), 1, None)]
    )


def test_replay_reads_fewer_files_per_batch_when_files_are_large(
    spark, tmp_path, output_dir
):
    batch_sizes = []
    for _ in range(6):
        append_file(tmp_path, ORDER_LINES, [make_order_line(1, 1, 1)])
    with patch("tillframe.streaming.runtime.MAX_BATCH_BYTES", 1):
        stream = replay(spark, str(tmp_path), ORDER_LINES, output_dir)
    start(
        stream,
        output_dir,
        lambda batch, _: batch_sizes.append(batch.count()),
        interval=None,
    ).awaitTermination()
    assert batch_sizes == [1] * 6

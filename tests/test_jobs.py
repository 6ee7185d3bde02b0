"""Tests for job outputs, recovery after interruption and idempotent reruns."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, StringType

from tests.building import (
    generate_dirty_tables,
    append_file,
    make_fact,
    make_order_line,
    record,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    plan_of,
    collect_rows,
    run_sql,
)
from tests.stopping import stop_at_commit
from tillframe.coffee import market_growth
from tillframe.definitions import get_sql_definition
from tillframe.functions.arithmetic import cast_decimals_to_double
from tillframe.plans import cascade, coffee_marts, feeds
from tillframe.plans.coffee_reports import coffee_report_run
from tillframe.plans.file_transfer import export_retail_files, import_retail_files
from tillframe.plans.retail_load import retail_schema_load
from tillframe.plans.retail_reports import retail_report_run
from tillframe.quality.checks import find_foreign_key_violations
from tillframe.registry import get_all_queries
from tillframe.retail.tables import RetailTables
from tillframe.sources import specs
from tillframe.sources.catalog import TableExistsError, generate_table_name
from tillframe.sources.parquet import read_table
from tillframe.sources.versions import VersionedOutput

PARENT_TABLES = {"order_headers": [(1,), (2,)], "customers": [(1,)], "products": [(1,)]}


def get_query_sql(name: str) -> str:
    return get_sql_definition(get_all_queries()[name])


def read_output(spark, output_dir, kind, name):
    return VersionedOutput(spark, f"{output_dir}/{kind}/{name}").read(name)


def version_count(*path_parts: str) -> int:
    return len(list(Path(*path_parts).glob("v*")))


class TestReportRuns:

    def test_completed_load_reruns_only_when_input_changes(
        self, spark, tables, output_dir
    ):
        data_dir = tables(managers=[(1,)])
        for _ in range(2):
            assert collect_rows(retail_schema_load(spark, data_dir, output_dir)) == [
                ("managers", "loaded", 1)
            ]
        assert version_count(output_dir) == 1
        write_tables(Path(data_dir), managers=[(1,), (1,), (None,)])
        outcomes = retail_schema_load(spark, data_dir, output_dir).drop("table_name")
        assert_same_rows(
            outcomes, [("loaded", 1), ("duplicate_key", 1), ("null_key", 1)]
        )

    def test_retail_run_resumes_and_builds_reports_from_loaded_tables(
        self, spark, sample_dir, output_dir
    ):
        with stop_at_commit("report/top_customers"):
            retail_report_run(spark, sample_dir, output_dir, year=2012)
        summary = retail_report_run(spark, sample_dir, output_dir, year=2012).collect()
        assert sorted(row.kind for row in summary) == ["report"] * 12 + ["table"] * 5
        assert version_count(output_dir, "tables") == 1

        loaded_dir = VersionedOutput(spark, f"{output_dir}/tables").current().path
        outcomes = run_sql(sample_dir, get_query_sql("retail_schema_load"))
        for name, kind, row_count in summary:
            if kind == "table":
                assert (name, "loaded", row_count) in outcomes
            else:
                report = read_output(spark, output_dir, kind, name)
                assert report.count() == row_count
                assert_matches_sql(
                    report, get_query_sql(name).replace("2011", "2012"), loaded_dir
                )


class TestLoad:
    def test_rejections_cascade_from_parent_to_child_tables(
        self, spark, tables, output_dir
    ):
        data_dir = tables(
            managers=[(1, "East", ""), (2, "North", "")],
            customers=[(1, "Ash", 1), (2, "Elm", 2)],
            products=[(1,)],
            order_headers=[(1,), (2,)],
            order_lines=[
                make_order_line(1, 2, 1, 1),
                make_order_line(1, 1, 1, 2, priority=""),
                make_order_line(1, 1, 1, 3, priority="Low"),
                make_order_line(1, 1, 1, 3, priority="Low"),
                make_order_line(1, 1, 1, 4, priority="Asap"),
                make_order_line(None, 1, 1, 5, priority="x" * 16),
            ],
        )
        retail_schema_load(spark, data_dir, output_dir)
        output = VersionedOutput(spark, output_dir)
        assert collect_rows(output.read("managers")) == [(1, "East", None)]
        assert collect_rows(output.read("managers_rejected")) == [
            (2, "North", "", None, "domain")
        ]
        assert collect_rows(
            output.read("order_lines").select("priority", "line_sales")
        ) == [("Low", 3)]
        assert_same_rows(
            output.read("order_lines_rejected").select("line_sales", "reason"),
            [
                (1, "orphan"),
                (2, "duplicate_key"),
                (3, "duplicate_key"),
                (4, "domain"),
                (5, "bad_value"),
            ],
        )

    def test_restarted_load_is_complete_and_output_reloads_without_rejections(
        self, spark, awkward_dir, output_dir
    ):
        with stop_at_commit(output_dir):
            retail_schema_load(spark, awkward_dir, output_dir)
        assert VersionedOutput(spark, output_dir).current() is None
        outcomes = retail_schema_load(spark, awkward_dir, output_dir)
        assert_matches_sql(outcomes, get_query_sql("retail_schema_load"), awkward_dir)

        version = VersionedOutput(spark, output_dir).current()
        assert all(
            version.read(spec.name).schema == spec.schema
            for spec in specs.RETAIL_TABLES
        )
        assert_same_rows(
            retail_schema_load(spark, version.path),
            outcomes.where("outcome = 'loaded'"),
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_csv_round_trip_preserves_values(spark, request, folder, output_dir):
    data_dir = request.getfixturevalue(folder)
    export_totals = export_retail_files(spark, data_dir, f"{output_dir}/files")
    csv_dir = VersionedOutput(spark, f"{output_dir}/files").current().path
    import_totals = collect_rows(
        import_retail_files(spark, csv_dir, f"{output_dir}/tables")
    )
    totals_queries = []
    assert_same_rows(import_totals, export_totals)
    for spec in specs.RETAIL_TABLES:
        exprs = {
            name: f"nullif({name}, '')" if dtype == StringType() else name
            for name, dtype in spec.columns.items()
        }
        imported = VersionedOutput(spark, f"{output_dir}/tables").read(spec.name)
        assert_same_rows(
            imported,
            run_sql(data_dir, f"SELECT {', '.join(exprs.values())} FROM {spec.name}"),
        )
        for name, expr in exprs.items():
            length_sql = (
                f"sum(strlen({expr}))" if spec.columns[name] == StringType() else "NULL"
            )
            sum_sql = (
                f"sum({expr})::DOUBLE"
                if isinstance(spec.columns[name], DecimalType)
                else "NULL"
            )
            counts_sql = f"count(*), count(*) - count({expr}), count(DISTINCT {expr})"
            totals_queries.append(
                f"SELECT '{spec.name}', '{name}', {counts_sql}, {length_sql}, {sum_sql} FROM {spec.name}"
            )
    assert_same_rows(
        import_totals, run_sql(data_dir, " UNION ALL ".join(totals_queries))
    )


class TestFeeds:
    def test_insert_is_idempotent_and_quarantines_raw_values(
        self, spark, tables, output_dir
    ):
        feed = [
            record(1, 9, make_order_line(2, 1, 1, "$5")),
            record(3, 1, make_order_line(2, 1, 1, "7")),
            record(2, 2, make_order_line(2, 1, 1, " 6.005 ")),
            record(4, 3, make_order_line(1, 1, 1, "8")),
        ]
        data_dir = tables(
            **PARENT_TABLES,
            order_lines=[make_order_line(1, 1, 1, 1)] * 2,
            order_line_feed=feed * 2,
        )
        with stop_at_commit(output_dir):
            feeds.order_line_feed_insert(spark, data_dir, output_dir)
        for _ in range(2):
            outcomes = feeds.order_line_feed_insert(spark, data_dir, output_dir).select(
                "record_id", "outcome"
            )
            assert_same_rows(
                outcomes,
                [
                    (1, "bad_value"),
                    (2, "inserted"),
                    (3, "duplicate_key"),
                    (4, "duplicate_key"),
                ],
            )
            output = VersionedOutput(spark, output_dir)
            lines = cast_decimals_to_double(output.read("order_lines")).select(
                "order_id", "line_sales"
            )
            assert_same_rows(lines, [(1, 1.0), (1, 1.0), (2, 6.01)])
            assert_same_rows(
                output.read("rejected").select("line_sales"), [("$5",), ("7",), ("8",)]
            )

    def test_insert_records_enforces_customer_constraints(
        self, spark, tables, output_dir
    ):
        rows = [
            {"cust_id": 1},
            {"cust_id": 2, "region_id": 5},
            {"cust_id": 2, "region_id": 4},
            {"cust_id": None},
        ]
        feed = [record(record_id, 1, row) for record_id, row in enumerate(rows)]
        data_dir = tables(managers=[(4,)], customers=[(1,)], customer_feed=feed)
        retail = RetailTables.read(spark, data_dir)
        records = read_table(spark, data_dir, specs.CUSTOMER_FEED)
        version = feeds.insert_records(
            retail, specs.CUSTOMERS, records, VersionedOutput(spark, output_dir)
        )
        expected_outcomes = enumerate(
            ["duplicate_key", "orphan", "inserted", "null_key"]
        )
        assert_same_rows(version.read("outcomes").drop("cust_id"), expected_outcomes)
        assert_same_rows(
            version.read("customers").select("cust_id", "region_id"),
            [(1, None), (2, 4)],
        )

    def test_upsert_applies_latest_valid_change(self, spark, tables, output_dir):
        feed = [
            record(9, 1, {"cust_id": 1, "cust_name": "early"}),
            record(2, 5, {"cust_id": 1, "cust_name": "tied"}),
            record(3, 5, {"cust_id": 1, "cust_name": ""}),
            record(4, 6, {"cust_id": 1, "cust_name": "late", "zip": 123456}),
        ]
        data_dir = tables(customers=[(1, "Ash", 7), (2, "", 7)], customer_feed=feed)
        merged = feeds.customer_upsert(spark, data_dir, output_dir).drop(
            "state", "city", "zip", "segment"
        )
        assert_same_rows(merged, [(1, None, None, "updated"), (2, "", 7, "kept")])
        rejected = VersionedOutput(spark, output_dir).read("rejected")
        assert collect_rows(rejected.select("zip", "bad_columns", "reason")) == [
            (123456, "zip", "bad_value")
        ]

    @pytest.mark.parametrize(
        "job, table",
        [
            (feeds.order_line_upsert, "order_lines"),
            (feeds.customer_upsert, "customers"),
            (feeds.returned_sales_restatement, "order_headers"),
        ],
    )
    def test_feed_merge_is_idempotent(
        self, spark, awkward_dir, tables, output_dir, job, table
    ):
        job(spark, awkward_dir, output_dir)
        merged = collect_rows(
            VersionedOutput(spark, output_dir).read(table).drop("action")
        )
        job(
            spark,
            tables(**{**generate_dirty_tables(seed=1), table: merged}),
            output_dir,
        )
        assert_same_rows(
            VersionedOutput(spark, output_dir).read(table).drop("action"), merged
        )

    def test_conform_types_splits_feed_into_converted_and_rejected(
        self, spark, awkward_dir, output_dir
    ):
        outcomes = feeds.conform_types(spark, awkward_dir, output_dir)
        output = VersionedOutput(spark, output_dir)
        feed = read_table(spark, awkward_dir, specs.ORDER_LINE_FEED)
        valid_df = outcomes.where("bad_columns IS NULL").drop("bad_columns")
        assert_same_rows(output.read("converted").select(*valid_df.columns), valid_df)
        invalid_df = feed.distinct().join(valid_df, "record_id", "left_anti")
        assert_same_rows(output.read("rejected").select(*feed.columns), invalid_df)


class TestCascade:
    TERRITORIES = {
        "managers": [(1, "West"), (2, "West"), (3, "East"), (4, "East")],
        "customers": [
            (1, "Ash", 1),
            (2, "Elm", 2),
            (3, "Fir", 3),
            (4, "Oak", None),
            (5, "Yew", 9),
        ],
        "order_lines": [
            make_order_line(None, 1, 7),
            make_order_line(None, 1, 7),
            make_order_line(2, 4, 7),
            make_order_line(3, 99, 7),
        ],
    }

    @staticmethod
    def survivors(spark, output_dir):
        output = VersionedOutput(spark, output_dir)
        return [
            sorted(row[0] for row in output.read(name).collect())
            for name in ("managers", "customers")
        ]

    def test_independent_deletes_succeed_unless_blocked(
        self, spark, tables, output_dir
    ):
        outcomes = cascade.cascade_delete(spark, tables(**self.TERRITORIES), output_dir)
        assert_same_rows(
            outcomes,
            [(1, 1, 2, False), (2, 1, 0, True), (3, 1, 0, True), (4, 0, 0, True)],
        )
        assert self.survivors(spark, output_dir) == [[1], [1, 4, 5]]

    def test_any_blocking_row_aborts_atomic_delete(self, spark, tables, output_dir):
        data_dir = tables(**self.TERRITORIES)
        assert (
            collect_rows(cascade.cascade_delete_blockers(spark, data_dir, output_dir))
            == [(1, None, 1, 7)] * 2
        )
        assert not Path(output_dir).exists()
        assert (
            collect_rows(
                cascade.cascade_delete_blockers(
                    spark, data_dir, output_dir, region="East"
                )
            )
            == []
        )
        assert self.survivors(spark, output_dir) == [[1, 2], [1, 2, 4, 5]]

    def test_delete_creates_no_orphans_and_preserves_remaining_rows(
        self, spark, sample_dir, output_dir
    ):
        assert (
            not cascade.cascade_delete(spark, sample_dir, output_dir)
            .where("deleted")
            .isEmpty()
        )
        output = VersionedOutput(spark, output_dir)
        before = RetailTables.read(spark, sample_dir)
        after = before.replace(
            managers=output.read("managers"), customers=output.read("customers")
        )
        for spec in (specs.CUSTOMERS, specs.ORDER_LINES):
            assert_same_rows(
                *(
                    find_foreign_key_violations(state[spec.name], spec, state)
                    for state in (before, after)
                )
            )
        assert set(collect_rows(after.customers)) < set(collect_rows(before.customers))

    def test_product_is_deleted_only_if_never_ordered(self, spark, tables, output_dir):
        retail = RetailTables.read(
            spark, tables(products=[(7,), (8,)], order_lines=[make_order_line(1, 2, 7)])
        )
        output = VersionedOutput(spark, output_dir)
        blockers = cascade.delete_atomically(retail, specs.PRODUCTS, lit(True), output)
        assert (
            collect_rows(blockers.select("order_id", "cust_id", "prod_id"))
            == [(1, 2, 7)]
            and output.current() is None
        )
        assert cascade.delete_atomically(
            retail, specs.PRODUCTS, col("prod_id") == 8, output
        ).isEmpty()
        assert collect_rows(output.read("products").select("prod_id")) == [(7,)]


class TestCoffeeMarts:

    def test_incremental_refresh_reads_only_new_files_regardless_of_posted_at(
        self, spark, tmp_path, output_dir
    ):
        def refresh():
            totals = coffee_marts.area_year_totals_refresh(
                spark, str(tmp_path / "in put"), output_dir
            )
            return collect_rows(totals.select("fact_rows", "late_rows", "act_sales"))

        def append_facts(*postings):
            rows = [
                make_fact(1, 2012, act_sales=sales, posted_at=posted_at)
                for sales, posted_at in postings
            ]
            append_file(tmp_path / "in put", specs.COFFEE_FACTS, rows)

        append_facts((10, "2013-05-05"))
        assert refresh() == [(1, 1, 10)]

        # Corrupt the already merged file so that rereading it would fail, preserving its size and mtime.
        (merged_file,) = (tmp_path / "in put").glob("*/*.parquet")
        file_stat = merged_file.stat()
        merged_file.write_bytes(bytes(file_stat.st_size))
        os.utime(merged_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
        append_facts((5, "2013-05-05"), (2, "2012-07-07"), (1, "2014-01-01"))
        assert refresh() == [(4, 3, 18)]

        merged_file.write_bytes(b"rewritten")
        with pytest.raises(ValueError, match="changed after it was merged"):
            refresh()

    def test_snapshot_saves_partitioned_table_and_requires_replace_to_overwrite(
        self, spark, sample_dir, awkward_dir, output_dir
    ):
        table_name = generate_table_name("mart")
        coffee_marts.coffee_mart_snapshot(spark, sample_dir, output_dir, table_name)
        with pytest.raises(TableExistsError):
            coffee_marts.coffee_mart_snapshot(
                spark, awkward_dir, output_dir, table_name
            )
        totals = coffee_marts.coffee_mart_snapshot(
            spark, awkward_dir, output_dir, table_name, replace=True
        )
        assert_matches_sql(totals, get_query_sql("coffee_mart_snapshot"), awkward_dir)

        assert "PartitionFilters: [isnotnull(sale_year" in plan_of(
            spark.table(table_name).where("sale_year = 2012")
        )
        ranking = cast_decimals_to_double(
            market_growth.top_growth_products(spark.table(table_name))
        )
        assert_matches_sql(ranking, get_query_sql("top_growth_products"), awkward_dir)

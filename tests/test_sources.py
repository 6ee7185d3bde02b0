"""Tests for fault-tolerant outputs, scratch storage, catalog tables and CSV files."""

import os
from functools import partial
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, nullif, raise_error, when

from tests.building import append_file, create_df
from tests.comparing import assert_same_rows, collect_rows
from tillframe.concurrency import run_concurrently
from tillframe.operators.totals import add_up
from tillframe.retail.returns import return_rate
from tillframe.retail.tables import RetailTables
from tillframe.sources import catalog
from tillframe.sources.delimited import read_csv, write_csv
from tillframe.sources.incremental import IncrementalTable
from tillframe.sources.scratch import (
    resolve_output_dir,
    get_scratch_root,
    stage,
    staging_scope,
    temporary_staging,
)
from tillframe.sources.specs import MANAGERS, ORDER_HEADERS
from tillframe.sources.versions import VersionedOutput

JOB_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


def make_failing_df(spark):
    return spark.range(3).select(
        when(col("id") == 2, raise_error("stopped")).otherwise(col("id")).alias("id")
    )


def get_input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


class TestTableSet:
    def test_unused_tables_need_not_exist(self, spark, tmp_path):
        append_file(tmp_path, ORDER_HEADERS, [(1, "Returned")])
        assert collect_rows(return_rate(RetailTables.read(spark, str(tmp_path)))) == [
            (1,)
        ]

    def test_replace_does_not_mutate_original(self, spark):
        tables = RetailTables(
            lambda spec: create_df(spark, spec.schema.toDDL(), [(1,)])
        )
        updated = tables.replace(products=tables.products.limit(0))
        assert (
            tables.products.count(),
            updated.products.count(),
            updated["managers"].count(),
        ) == (1, 0, 1)
        with pytest.raises(TypeError):
            tables.replace(product=tables.products)


class TestVersionedOutput:
    def test_failed_publish_preserves_previous_version(self, spark, output_dir):
        VersionedOutput(spark, output_dir).publish(
            {"a": spark.range(1), "b": spark.range(1)}
        )
        with pytest.raises(JOB_FAILURE_ERRORS):
            VersionedOutput(spark, output_dir).publish(
                {"a": spark.range(2), "b": make_failing_df(spark)}
            )
        output = VersionedOutput(spark, output_dir)
        assert (output.read("a").count(), output.read("b").count()) == (1, 1)

        output.publish({"a": spark.range(3), "b": spark.range(3)}, remark="é")
        assert (
            output.read("a").count(),
            output.read("b").count(),
            output.current().notes,
        ) == (3, 3, {"remark": "é"})

    def test_drop_deletes_only_its_own_files(self, spark, output_dir):
        previous_paths = get_input_paths(
            VersionedOutput(spark, output_dir).publish({"a": spark.range(1)}).read("a")
        )
        unrelated_file = Path(output_dir, "notes.txt")
        unrelated_file.write_text("keep")
        output = VersionedOutput(spark, output_dir)
        own_paths = get_input_paths(output.publish({"a": spark.range(2)}).read("a"))
        output.drop()
        assert all(
            path.exists() for path in [*previous_paths, unrelated_file]
        ) and not any(path.exists() for path in own_paths)
        with pytest.raises(FileNotFoundError):
            VersionedOutput(spark, output_dir).read("a")


class TestIncrementalTable:
    @pytest.mark.parametrize("max_parts", [1, 3])
    def test_merge_is_idempotent_across_restarts(self, spark, output_dir, max_parts):
        def open_table():
            return IncrementalTable(
                spark, output_dir, partial(add_up, keys=["key"]), max_parts
            )

        for batch_id in range(1, 6):
            batch_df = create_df(spark, "key int, n long", [(None, 1), (batch_id, 10)])
            assert open_table().merge(batch_id, batch_df)
            assert not open_table().merge(
                batch_id, batch_df
            ) and not open_table().merge(1, batch_df)
            assert_same_rows(
                open_table().read(),
                [(None, batch_id), *[(key + 1, 10) for key in range(batch_id)]],
            )

    def test_failed_batch_can_be_retried(self, spark, output_dir):
        table = IncrementalTable(spark, output_dir)
        table.merge(0, spark.range(1))
        with pytest.raises(JOB_FAILURE_ERRORS):
            table.merge(1, make_failing_df(spark))
        assert table.read().count() == 1
        assert table.merge(1, spark.range(3)) and table.read().count() == 4

    def test_compaction_is_tiered_and_removes_obsolete_parts(self, spark, output_dir):
        table = IncrementalTable(spark, output_dir, max_parts=3)
        rows_written = []
        for batch_id in range(19):
            table.merge(batch_id, spark.range(1, numPartitions=1))
            version = VersionedOutput(spark, output_dir).current()
            rows_written.append(pq.read_table(f"{version.path}/rows.parquet").num_rows)
        assert rows_written == [1, 1, 3, 1, 1, 3, 1, 1, 9] * 2 + [1]
        assert (version.notes["last_batch"], list(version.notes["parts"].values())) == (
            18,
            [2, 2, 0],
        )
        assert table.read().count() == 19 and len(list(Path(output_dir).iterdir())) == 3


class TestScratch:
    def test_stage_writes_to_checkpoint_dir(self, spark):
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        staged_paths = get_input_paths(stage(spark.range(3), "numbers"))
        assert staged_paths and all(
            path.is_relative_to(urlparse(checkpoint_dir).path) for path in staged_paths
        )

    def test_temporary_staging_deletes_files_on_exit(self, spark):
        with temporary_staging(spark, "numbers") as stage_fn:
            staged_paths = get_input_paths(stage_fn(spark.range(3)))
        assert staged_paths and not any(path.exists() for path in staged_paths)

    def test_staging_scope_deletes_own_tables_and_preserves_job_output(self, spark):
        out_of_scope_df = stage(spark.range(2), "numbers")
        with staging_scope():
            staged_paths = sum(
                run_concurrently(
                    spark,
                    *[lambda: get_input_paths(stage(spark.range(3), "numbers"))] * 2,
                ),
                [],
            )
            output = VersionedOutput(spark, resolve_output_dir(spark, None, "job"))
            output.publish({"numbers": spark.range(3)})
        assert staged_paths and not any(path.exists() for path in staged_paths)
        assert (out_of_scope_df.count(), output.read("numbers").count()) == (2, 3)

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_checkpoint_dir(self, master):
        mock_spark = Mock(
            **{
                "conf.get.return_value": None,
                "sparkContext.getCheckpointDir.return_value": None,
            }
        )
        mock_spark.sparkContext.master = master
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_scratch_root(mock_spark)


class TestCatalog:
    def test_new_table_is_empty_and_insert_matches_columns_by_name(
        self, spark, output_dir
    ):
        name = catalog.generate_table_name("headers")
        table = catalog.create_table(spark, name, ORDER_HEADERS, output_dir)
        assert table.schema == ORDER_HEADERS.schema and table.isEmpty()
        df = create_df(spark, "status string, order_id long", [("Open", 1)])
        assert collect_rows(catalog.insert_into(df, name)) == [(1, "Open")]
        with pytest.raises(catalog.TableExistsError):
            catalog.create_table(spark, name, ORDER_HEADERS, output_dir)

    def test_replace_is_opt_in_and_preserves_old_table_on_failure(
        self, spark, output_dir
    ):
        name = catalog.generate_table_name("default.numbers")
        old_files = get_input_paths(
            catalog.create_table_as(spark.range(1), name, output_dir)
        )
        with pytest.raises(catalog.TableExistsError):
            catalog.create_table_as(spark.range(2), name, output_dir)
        with pytest.raises(JOB_FAILURE_ERRORS):
            catalog.create_table_as(
                make_failing_df(spark), name, output_dir, replace=True
            )
        assert spark.table(name).count() == 1
        assert (
            catalog.create_table_as(
                spark.range(2), name, output_dir, replace=True
            ).count()
            == 2
        )

        catalog.drop_table(spark, name)
        assert not spark.catalog.tableExists(name) and all(
            path.exists() for path in old_files
        )

    def test_interrupted_rename_preserves_old_table(self, spark, output_dir):
        name = catalog.generate_table_name("numbers")
        original_rename = catalog._rename
        catalog.create_table_as(spark.range(1), name, output_dir)

        def fail_on_new_table_rename(session, old_name, new_name):
            if "replaced" not in old_name + new_name:
                raise InterruptedError
            original_rename(session, old_name, new_name)

        with patch.object(catalog, "_rename", fail_on_new_table_rename), pytest.raises(
            InterruptedError
        ):
            catalog.create_table_as(spark.range(2), name, output_dir, replace=True)
        assert spark.table(name).count() == 1

    def test_relative_path_resolves_against_working_directory(self, spark, output_dir):
        table = catalog.create_table_as(
            spark.range(1),
            catalog.generate_table_name("near"),
            os.path.relpath(output_dir),
        )
        assert {path.parents[1] for path in get_input_paths(table)} == {
            Path(output_dir)
        }

    @pytest.mark.parametrize("years", [3, 70])
    def test_partitioned_write_skips_sort(self, spark, output_dir, years):
        original_save = DataFrameWriter.saveAsTable
        plans = []
        name = catalog.generate_table_name("by_year")

        def explain_insert():
            return spark.sql(
                f"EXPLAIN INSERT INTO {name} SELECT id, id FROM range(9) DISTRIBUTE BY id"
            ).first()[0]

        def save_and_explain(writer, *args, **options):
            original_save(writer, *args, **options)
            plans.append(explain_insert())

        df = spark.range(500, numPartitions=1).withColumn(
            "year", nullif(col("id") % years, lit(0))
        )
        with patch.object(DataFrameWriter, "saveAsTable", save_and_explain):
            assert_same_rows(
                catalog.create_table_as(df, name, output_dir, partition_by=["year"]), df
            )
        assert ["Sort [year" in plan for plan in plans] == [False]
        assert (
            "Sort [year" in explain_insert()
        ), "the session's own writes must stay as they were"

    def test_managed_tables_are_never_dropped(self, spark, output_dir):
        name = catalog.generate_table_name("managed")
        spark.range(1).write.saveAsTable(name)
        with pytest.raises(ValueError, match="external"):
            catalog.create_table_as(spark.range(2), name, output_dir, replace=True)
        assert spark.table(name).count() == 1

    def test_temporary_table_removes_catalog_entry_and_files(self, spark):
        with catalog.temporary_table(spark.range(3), "fleeting") as table:
            table_paths = get_input_paths(table)
            assert len(spark.catalog.listTables(pattern="fleeting*")) == 1
        assert not spark.catalog.listTables(pattern="fleeting*") and not any(
            path.exists() for path in table_paths
        )


class TestDelimited:
    def test_round_trip_preserves_special_characters(self, spark, output_dir):
        # Synthetic edge cases for CSV quoting, escaping and encoding.
        texts = [
            "a,b",
            '"',
            '""',
            'say "hi"',
            "\\",
            '\\"',
            "end\\",
            "#note",
            "NULL",
            "null",
            "\\N",
            "x" * 70_000,
        ]
        texts += [
            "a\nb",
            "a\r\nb",
            "a\rb",
            "\r",
            "\n",
            "\N{LINE SEPARATOR}",
            " ",
            " a ",
            "\t",
            "nul\x00byte",
        ]
        texts += [
            "é\N{HOT BEVERAGE}",
            "e\N{COMBINING ACUTE ACCENT}",
            "\N{BYTE ORDER MARK}mark",
            "\N{TEAPOT}",
        ]
        rows = [(i, text, text) for i, text in enumerate(texts)] + [
            (None, None, None)
        ] * 2
        write_csv(
            create_df(spark, MANAGERS.schema.toDDL(), [*rows, (-1, "", "")]), output_dir
        )
        assert_same_rows(
            read_csv(spark, output_dir, MANAGERS), [*rows, (-1, None, None)]
        )

    def test_reads_crlf_line_endings(self, spark, tmp_path):
        (tmp_path / "part.csv").write_bytes(
            b'order_id,status\r\n1,Open\r\n2,\r\n3,"a,b"\r\n'
        )
        assert collect_rows(read_csv(spark, str(tmp_path), ORDER_HEADERS, "\r\n")) == [
            (1, "Open"),
            (2, None),
            (3, "a,b"),
        ]

    @pytest.mark.parametrize(
        "content",
        [
            "status,order_id\n1,2\n",
            "order_id,status\nx,Open\n",
            "order_id,status\n1,a,b\n",
        ],
    )
    def test_read_fails_on_header_mismatch_or_malformed_row(
        self, spark, tmp_path, content
    ):
        (tmp_path / "part.csv").write_text(content)
        with pytest.raises(JOB_FAILURE_ERRORS):
            read_csv(spark, str(tmp_path), ORDER_HEADERS).collect()

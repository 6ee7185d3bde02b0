"""Tests for physical plan properties that affect performance at scale, and the expected sort columns of reports."""

import re
from unittest.mock import patch

import pytest

from tests.comparing import plan_of
from tillframe.coffee.sample import sample_facts
from tillframe.coffee.tables import CoffeeTables
from tillframe.operators import joins
from tillframe.plans.retail_load import validate_rows
from tillframe.registry import get_all_queries
from tillframe.retail.tables import RetailTables
from tillframe.sources import scratch, specs

QUERIES = get_all_queries()

EXPECTED_SORT_COLUMNS = {
    "areas_above_state_avg": ["state_name"],
    "areas_above_state_avg_same_year": ["state_name"],
    "high_margin_products": ["total_sales"],
    "declining_products": ["area_id", "profit_decline"],
    "areas_over_budget": ["state_name"],
    "growth_type_products": ["market", "prod_type", "sales_increase"],
    "least_marketed_products": ["state_name", "marketing_cost"],
    "low_margin_areas": ["state_name", "marketing_pct"],
    "weak_area_sales_change": ["sales_diff_pct"],
    "area_sales_growth": ["sales_diff_pct"],
    "low_share_categories": ["cust_name"],
    "price_gap_by_region": ["avg_diff_pct"],
    "lines_by_date_and_amount": ["order_date", "line_sales"],
}


@pytest.fixture(scope="module")
def executed_plan(spark, sample_dir):
    """Return a function that runs a query and returns the final plans of its staged tables and result.

    The metadata length limit is raised so that file scan details are not truncated.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def run_query(name: str, broadcast_threshold: str = "10m") -> str:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        with patch.object(
            scratch, "write_table", wraps=scratch.write_table
        ) as write_table_spy:
            result = QUERIES[name](session, sample_dir)
        dfs = [*[call.args[0] for call in write_table_spy.call_args_list], result]
        for df in dfs:
            df.collect()
        return "\n".join(map(plan_of, dfs))

    return run_query


def get_executed_scans(plan: str, table: str) -> list[str]:
    """Return the table's executed scans. Scans in the initial AQE plan have no ColumnarToRow, so they are skipped."""
    return re.findall(
        rf"ColumnarToRow\n.*(FileScan parquet .*/{table}\.parquet.*)", plan
    )


@pytest.mark.parametrize(
    "name, table, pushed, columns",
    [
        (
            "line_dominant_areas",
            "coffee_facts",
            "GreaterThanOrEqual(sale_date,2012-01-01)",
            4,
        ),
        (
            "area_sales_growth",
            "coffee_facts",
            "LessThanOrEqual(sale_date,2013-12-31)",
            3,
        ),
        (
            "top_products_in_year",
            "order_lines",
            "GreaterThanOrEqual(order_date,2011-01-01)",
            3,
        ),
        ("returned_sales", "order_headers", "(status,Returned)", 2),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    executed_plan, name, table, pushed, columns
):
    (scan,) = get_executed_scans(executed_plan(name), table)
    assert pushed in scan and scan.partition("ReadSchema")[2].count(":") - 1 == columns


@pytest.mark.parametrize(
    "name, table",
    [
        ("areas_over_budget", "coffee_facts"),
        ("areas_above_state_avg", "coffee_facts"),
        ("areas_above_state_avg_same_year", "coffee_facts"),
        ("least_marketed_products", "coffee_facts"),
        ("low_margin_areas", "coffee_facts"),
        ("growth_type_products", "coffee_facts"),
        ("strong_area_sales_growth", "coffee_facts"),
        ("months_of_loss_making_areas", "coffee_facts"),
        ("top_customers", "order_lines"),
        ("top_returning_customers", "order_lines"),
        ("low_share_categories", "order_lines"),
        ("product_return_rates", "order_lines"),
        ("above_average_products", "order_lines"),
        ("check_foreign_key", "order_lines"),
    ],
)
def test_fact_table_is_scanned_once(executed_plan, name, table):
    assert len(get_executed_scans(executed_plan(name), table)) == 1


def test_large_dimension_adds_one_join_key_scan_shared_across_reports(executed_plan):
    joins._collect_cached.cache_clear()
    with patch.object(joins, "hot_values", wraps=joins.hot_values) as hot_values_spy:
        plans = [
            executed_plan(name, "3k")
            for name in ("top_growth_products", "product_rank_in_market")
        ]
    assert [len(get_executed_scans(plan, "coffee_facts")) for plan in plans] == [1, 1]
    assert [call.args[0].columns for call in hot_values_spy.call_args_list] == [
        ["area_id"]
    ]


@pytest.mark.parametrize(
    "name, operator",
    [
        ("top_areas_per_state", r"WindowGroupLimit .* Partial"),
        ("top_customers", "TakeOrderedAndProject"),
        ("largest_orders", "TakeOrderedAndProject"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(executed_plan, name, operator):
    assert re.search(operator, executed_plan(name))


@pytest.mark.parametrize(
    "name, key",
    [
        ("areas_above_state_avg", "state_name"),
        ("areas_above_state_avg_same_year", "state_name"),
        ("product_return_rates", "category"),
    ],
)
def test_joins_on_low_cardinality_keys_are_broadcast(executed_plan, name, key):
    join_strategies = re.findall(
        rf"(\w+Join) \[(?:coalesce\()?{key}",
        executed_plan(name, broadcast_threshold="4k"),
    )
    assert set(join_strategies) == {"BroadcastHashJoin"}


def test_sampling_filter_is_applied_before_shuffle(
    spark_without_broadcasts, sample_dir
):
    plan = plan_of(
        sample_facts(CoffeeTables.read(spark_without_broadcasts, sample_dir))
    )
    assert (
        "Exchange" not in re.search(r"(?s)Filter [^\n]*row_index.*?FileScan", plan)[0]
    )


def test_load_applies_window_only_to_duplicate_keys(spark, sample_dir):
    tables = RetailTables.read(spark, sample_dir)
    with scratch.temporary_staging(spark, "load") as materialize:
        plan = plan_of(
            validate_rows(tables.order_lines, specs.ORDER_LINES, tables, materialize)
        )
    assert re.search(r"BroadcastHashJoin .* Inner", plan.rpartition("Window")[2])

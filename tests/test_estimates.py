"""Test that sketch and sample estimates are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from tests.building import make_fact
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tillframe.coffee.queries import sampled_state_sales
from tillframe.operators.sampling import deterministic_sample
from tillframe.retail import estimates, queries
from tillframe.retail.tables import RetailTables
from tillframe.sources.parquet import read_table
from tillframe.sources.specs import CATEGORIES, COFFEE_FACTS
from tillframe.sources.versions import VersionedOutput


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_buyer_and_order_estimates_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT ['category_year', 'category', 'year', 'total'][1 + grouping(category, order_year)],
            category, order_year, count(*), count(DISTINCT cust_id), count(DISTINCT order_id)
        FROM (SELECT *, year(order_date) AS order_year FROM order_lines JOIN products USING (prod_id))
        GROUP BY CUBE (category, order_year)""",
    )
    estimated = {
        row[:4]: row[4:]
        for row in collect_rows(queries.approx_buyers_by_category(spark, data_dir))
    }
    assert estimated == {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in exact
    }


def test_category_overlap_error_is_within_five_percent_of_total_buyers(spark, data_dir):
    buyers = run_sql(
        data_dir,
        f"""SELECT list(DISTINCT category) FROM order_lines JOIN products USING (prod_id)
        WHERE cust_id IS NOT NULL AND category IN {CATEGORIES} GROUP BY cust_id""",
    )
    estimated = dict(collect_rows(queries.approx_category_overlap(spark, data_dir)))
    assert len(estimated) == 7 and "Furniture+Office Supplies+Technology" in estimated
    for combination, estimate in estimated.items():
        exact = sum(
            set(combination.split("+")) <= set(categories) for (categories,) in buyers
        )
        assert estimate == pytest.approx(exact, abs=max(2, 0.05 * len(buyers)))


def test_category_overlap_is_zero_for_all_combinations_on_empty_input(spark, empty_dir):
    assert [
        row.buyer_estimate
        for row in queries.approx_category_overlap(spark, empty_dir).collect()
    ] == [0] * 7


@pytest.mark.parametrize(
    "estimate", [estimates.buyers_by_category, estimates.category_overlap]
)
def test_estimates_are_unaffected_by_duplicates_and_repartitioning(
    spark, large_dir, estimate
):
    retail = RetailTables.read(spark, large_dir)
    # Use one customer per order so the cardinality exceeds what a sketch can count exactly.
    lines = retail.order_lines.withColumn("cust_id", col("order_id"))
    lines_with_duplicates = lines.unionByName(lines.where("qty = 1")).repartition(5)
    assert_same_rows(
        *(
            estimate(retail.replace(order_lines=df)).drop("line_count")
            for df in (lines, lines_with_duplicates)
        )
    )


def test_gap_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    gaps_by_territory = dict(
        run_sql(
            data_dir,
            """SELECT region_id, list(gap::DOUBLE ORDER BY gap) FROM (
                SELECT region_id, line_sales - unit_price * qty * (1 - discount) - ship_cost AS gap
                FROM order_lines JOIN products USING (prod_id) JOIN customers USING (cust_id)
                JOIN managers USING (region_id)
            ) WHERE gap IS NOT NULL GROUP BY ALL""",
        )
    )
    result = queries.approx_price_gap_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in result} == {
        (region_id, len(gaps)) for region_id, gaps in gaps_by_territory.items()
    }
    for row in result:
        gaps = gaps_by_territory[row.region_id]
        assert list(row[2:]) == sorted(row[2:])
        for column, quantile in estimates.GAP_QUANTILES.items():
            assert row[column] in gaps
            assert bisect_left(gaps, row[column]) <= (quantile + 0.005) * len(gaps)
            assert bisect_right(gaps, row[column]) >= (quantile - 0.005) * len(gaps)


def assert_heavy_hitters_within_bounds(order_lines):
    counts = dict(
        collect_rows(
            order_lines.where("prod_id IS NOT NULL").groupBy("prod_id").count()
        )
    )
    total = sum(counts.values())
    heavy_hitters = estimates.find_heavy_hitter_products(order_lines).collect()
    assert {row.prod_id for row in heavy_hitters} >= {
        prod_id for prod_id, count in counts.items() if count >= 0.001 * total
    }
    for row in heavy_hitters:
        assert row.total_lines == total and counts[row.prod_id] >= 0.0008 * total
        assert abs(row.line_estimate - counts[row.prod_id]) <= 0.0002 * total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    assert_heavy_hitters_within_bounds(RetailTables.read(spark, data_dir).order_lines)


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    prod_id = when(col("id") < 150_000, floor(F.sqrt("id"))).otherwise(col("id"))
    assert_heavy_hitters_within_bounds(
        spark.range(500_000, numPartitions=4).select(prod_id.alias("prod_id"))
    )


def assert_sample_within_bounds(spark, data_dir, output_dir):
    exact = run_sql(
        data_dir,
        """SELECT state_name, count(*), sum(sales), sum(sales ** 2), sum(profit), sum(profit ** 2) FROM (
            SELECT state_name, coalesce(act_sales, 0)::DOUBLE AS sales, coalesce(act_profit, 0)::DOUBLE AS profit
            FROM coffee_facts JOIN coffee_areas USING (area_id) JOIN coffee_states USING (state_id)
        ) GROUP BY ALL""",
    )
    estimated = {
        row.state_name: row
        for row in sampled_state_sales(spark, data_dir, output_dir).collect()
    }
    assert len(estimated) == len(exact)
    for state, row_count, sales, sales_sum_squares, profit, profit_sum_squares in exact:
        assert estimated[state].fact_rows == row_count
        assert (
            abs(estimated[state].sample_rows - row_count / 10)
            <= 2 * sqrt(row_count) + 1
        )
        assert abs(estimated[state].sales_estimate - sales) <= 20 * sqrt(
            sales_sum_squares
        )
        assert abs(estimated[state].profit_estimate - profit) <= 20 * sqrt(
            profit_sum_squares
        )
    sample_df = VersionedOutput(spark, output_dir).read("fact_sample")
    assert sample_df.count() == sum(row.sample_rows for row in estimated.values())


def test_sample_estimates_are_within_error_bounds(spark, data_dir, output_dir):
    assert_sample_within_bounds(spark, data_dir, output_dir)


def test_sample_selects_ten_percent_of_duplicate_rows(spark, tables, output_dir):
    data_dir = tables(
        coffee_states=[(1,)],
        coffee_areas=[(1, 1)],
        coffee_facts=[make_fact(1, 2012, act_sales=5)] * 5000,
    )
    assert_sample_within_bounds(spark, data_dir, output_dir)


def test_sample_depends_on_seed_but_not_on_partitioning(spark, awkward_dir):
    facts = read_table(spark, awkward_dir, COFFEE_FACTS)
    assert_same_rows(
        deterministic_sample(facts, 0.1, seed=1),
        deterministic_sample(facts.repartition(7), 0.1, seed=1),
    )
    assert set(collect_rows(deterministic_sample(facts, 0.1, seed=1))) != set(
        collect_rows(deterministic_sample(facts, 0.1, seed=2))
    )
    assert_same_rows(deterministic_sample(facts, 1.0, seed=1), facts)

"""Test the coffee queries against hand-computed results for thresholds, ties, missing years and sort orders."""

import pytest

from tests.building import make_fact
from tests.by_hand import reference_sigma_clip
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tillframe.coffee import queries


@pytest.fixture
def coffee(tables):
    """Return a factory that writes the given facts to a data directory. By default, areas 0 to 19 are in one state."""
    defaults = {
        "coffee_states": [(1, "Alder", "North")],
        "coffee_areas": [(area_id, 1) for area_id in range(20)],
        "coffee_products": [(1, "Pot", "Coffee", "Beans"), (2, "Urn", "Tea", "Leaves")],
    }
    return lambda facts, **overrides: tables(
        **{**defaults, **overrides}, coffee_facts=facts
    )


def make_one_area_per_state(state_names):
    return {
        "coffee_states": [
            (state_id, name, "North") for state_id, name in enumerate(state_names)
        ],
        "coffee_areas": [(state_id, state_id) for state_id in range(len(state_names))],
    }


def make_two_year_facts(amounts, measure):
    """Build fact rows for areas 0, 1, ... from one (2012, 2013) pair of amounts per area."""
    return [
        make_fact(area_id, year, **{measure: amount})
        for area_id, pair in enumerate(amounts)
        for year, amount in zip((2012, 2013), pair)
        if amount is not None
    ]


def test_all_time_sales_are_compared_with_single_year_mean(spark, coffee):
    data_dir = coffee(make_two_year_facts([(100, 100), (None, 100)], "act_sales"))
    assert collect_rows(queries.state_avg_area_sales(spark, data_dir)) == [
        ("Alder", 100)
    ]
    assert collect_rows(queries.areas_above_state_avg(spark, data_dir)) == [
        (0, "Alder", 100, 200)
    ]
    assert collect_rows(queries.areas_above_state_avg_same_year(spark, data_dir)) == []


@pytest.mark.parametrize("others, threshold", [(90, 100), (9, 10)])
def test_area_exactly_at_threshold_is_excluded(spark, coffee, others, threshold):
    """The means, 1000/11 and 100/11, are repeating decimals. The first rounds up and the second rounds down."""
    sales = [
        (None, threshold),
        (f"{threshold - others}.0001", others),
        *[(None, others)] * 9,
    ]
    result = queries.areas_above_state_avg(
        spark, coffee(make_two_year_facts(sales, "act_sales"))
    )
    assert [row.area_id for row in result.collect()] == [1]


def test_margin_threshold_applies_to_rounded_margin(spark, coffee):
    facts = [
        make_fact(None, None, 1, act_sales=100, act_profit="15.004"),
        make_fact(77, None, 2, act_sales=100, act_profit="15.005"),
    ]
    assert collect_rows(queries.high_margin_products(spark, coffee(facts))) == [
        ("Urn", 100, 15.01)
    ]


def test_line_dominance_is_strict_requires_both_lines_and_ignores_signs(spark, coffee):
    profits = [(10, 21), (10, 20), (-10, -15), (None, 50)]
    facts = [
        make_fact(area, 2012, n + 1, act_profit=pair[n])
        for area, pair in enumerate(profits)
        for n in (0, 1)
    ]
    assert_same_rows(
        queries.line_dominant_areas(spark, coffee(facts)),
        [(0, 10.0, 21.0), (2, -10.0, -15.0)],
    )


def test_top_declining_areas_can_include_growing_areas(spark, coffee):
    data_dir = coffee(
        make_two_year_facts(
            [(100, 40), (50, 50), (10, 30), (20, None), (0, -5)], "act_profit"
        )
    )
    declines = queries.top_declining_areas(spark, data_dir).select(
        "area_id", "profit_decline"
    )
    assert_same_rows(declines, [(0, 60.0), (2, -20.0)])
    assert collect_rows(queries.declining_products(spark, data_dir)) == [
        (0, "Alder", "Pot", 60)
    ]


def test_budget_thresholds_apply_to_unrounded_signed_percentages(spark, coffee):
    profits = [(120, 100), ("120.004", 100), (-150, -100), (500, 0)]
    facts = [
        make_fact(
            area,
            2012,
            act_profit=actual,
            bud_profit=budget,
            act_sales=150,
            bud_sales=100,
        )
        for area, (actual, budget) in enumerate(profits)
    ]
    result = queries.areas_over_budget(spark, coffee(facts))
    assert collect_rows(result.select("area_id", "profit_diff_pct")) == [
        (1, 20),
        (2, 50),
    ]


def test_null_growth_ranks_first_and_ties_are_kept(spark, coffee):
    profits = make_two_year_facts([(0, 9), (0, 5), (1, 6), (0, 3)], "act_profit")
    facts = [{**row, "product_id": row["area_id"]} for row in profits]
    data_dir = coffee(
        [*facts, make_fact(1, 2011, 4, act_profit=1)],
        coffee_products=[(key, f"P{key}") for key in range(5)],
    )
    assert_same_rows(
        queries.top_growth_products(spark, data_dir).drop("market"),
        [("P4", None, 1), ("P0", 9.0, 2), ("P1", 5.0, 3), ("P2", 5.0, 3)],
    )


def test_state_ties_are_broken_by_name(spark, coffee):
    state_names = [None, "é", "b", "a", "Z", "B", ""]
    facts = [make_fact(area, 2012, act_sales=100, act_marketing=5) for area in range(7)]
    result = queries.lowest_marketing_states(
        spark, coffee(facts, **make_one_area_per_state(state_names))
    )
    assert [row.state_name for row in result.collect()] == ["", "B", "Z", "a", "b"]


def test_state_with_null_name_counts_towards_limit_but_returns_no_areas(spark, coffee):
    facts = [
        make_fact(area, 2012, act_sales=100, act_profit=1, act_marketing=10 - area)
        for area in range(6)
    ]
    data_dir = coffee(facts, **make_one_area_per_state([None, *"abcde"]))
    assert [
        row.state_name for row in queries.low_margin_areas(spark, data_dir).collect()
    ] == list("abcd")


def test_mean_margin_weights_states_equally(spark, coffee):
    facts = [
        make_fact(0, 2012, act_profit=1, act_sales=10),
        make_fact(1, 2012, act_profit=300, act_sales=1000),
        make_fact(2, 2012),
    ]
    data_dir = coffee(facts, **make_one_area_per_state("abc"))
    assert collect_rows(queries.avg_state_margin(spark, data_dir)) == [(20,)]
    justified_df = queries.marketing_justified_states(spark, data_dir).select(
        "state_name", "justified"
    )
    assert_same_rows(justified_df, [("a", False), ("b", True), ("c", False)])


@pytest.mark.parametrize("stranger", [None, 999])
def test_unmatched_areas_count_towards_mean_but_are_not_returned(
    spark, coffee, stranger
):
    profits = {1: 10, 2: 20, stranger: 90}
    facts = [
        make_fact(area, year, act_profit=profit)
        for area, profit in profits.items()
        for year in (2012, 2013)
    ]
    data_dir = coffee(facts)
    assert_same_rows(
        queries.persistently_weak_areas(spark, data_dir), [(1, "Alder"), (2, "Alder")]
    )
    assert collect_rows(queries.strong_area_sales_growth(spark, data_dir)) == []


def test_result_is_readable_after_weak_area_table_is_dropped(spark, sample_dir):
    result = queries.weak_area_sales_change(spark, sample_dir)
    assert not spark.catalog.listTables(pattern="weak_areas*") and result.count() > 0


def test_trimmed_benchmark_matches_reference_sigma_clip(spark, sample_dir):
    sales_by_state = run_sql(
        sample_dir,
        """SELECT state_name, list(sales) FROM (
            SELECT state_name, area_id, sum(act_sales) AS sales
            FROM coffee_facts JOIN coffee_areas USING (area_id) JOIN coffee_states USING (state_id)
            WHERE year(sale_date) = 2013 AND act_sales IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL""",
    )
    expected = [
        (state, *reference_sigma_clip(sales)) for state, sales in sales_by_state
    ]
    assert_same_rows(queries.trimmed_state_benchmark(spark, sample_dir), expected)

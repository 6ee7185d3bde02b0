"""Entry points for running the coffee analyses on a data directory.

Each docstring describes the query with its default arguments. `years` is the (base year, later year) pair, `n` is a
row limit, and `k` is a rank limit that includes ties. In a drill-down query, they also apply to the parent query.

Amounts are computed as decimals and returned as doubles. Parent query results are materialized as staged tables, in
`output_dir` if given and in scratch space otherwise, so repeated reads return the same rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tillframe.coffee import (
    area_trends,
    audits,
    benchmarks,
    budget,
    margins,
    market_growth,
    sample,
)
from tillframe.coffee.tables import (
    COMPARED_YEARS,
    CoffeeTables,
    Years,
    filter_known_areas,
)
from tillframe.functions.arithmetic import cast_decimals_to_double
from tillframe.sources.catalog import temporary_table
from tillframe.sources.parquet import read_table
from tillframe.sources.scratch import resolve_output_dir, stage
from tillframe.sources.specs import COFFEE_FACTS
from tillframe.sources.versions import VersionedOutput

BASE_YEAR, LATER_YEAR = COMPARED_YEARS
YEARLY_PROFIT_COLUMNS = ("profit_y0", "profit_y1")
YEARLY_SALES_COLUMNS = ("sales_y0", "sales_y1")


def _load_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return CoffeeTables.read(spark, data_dir).area_summary()


def _load_two_year_summary(
    spark: SparkSession, data_dir: str, years: Years
) -> DataFrame:
    """Load the area summary for `years` only, so the scan can skip all other years."""
    return CoffeeTables.read(spark, data_dir).in_years(*years).area_summary(years)


def _materialize_summary(summary: DataFrame, *metric_cols: str) -> DataFrame:
    """Materialize selected summary columns so a report that reads them twice scans the fact table only once."""
    return stage(
        summary.select("area_id", "state_name", "has_state", *metric_cols),
        "area_summary",
    )


def _load_state_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.compute_state_ratios(
        filter_known_areas(_load_area_summary(spark, data_dir))
    )


def _publish_table(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    output = VersionedOutput(
        df.sparkSession, resolve_output_dir(df.sparkSession, output_dir, name)
    )
    return output.publish({name: cast_decimals_to_double(df)}).read(name)


def _get_areas_above_state_avg(
    summary: DataFrame, sales_col: str, factor: float
) -> DataFrame:
    averages = stage(benchmarks.state_avg_area_sales(summary), "state_averages")
    return cast_decimals_to_double(
        benchmarks.areas_above_state_avg(summary, averages, sales_col, factor)
    )


def state_avg_area_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = LATER_YEAR,
) -> DataFrame:
    """Compute each state's mean sales per area in 2013."""
    averages = benchmarks.state_avg_area_sales(
        _load_two_year_summary(spark, data_dir, (year, year))
    )
    return _publish_table(averages, "state_avg_area_sales", output_dir)


def areas_above_state_avg(
    spark: SparkSession, data_dir: str, year: int = LATER_YEAR, factor: float = 1.1
) -> DataFrame:
    """Return the areas whose all-time sales are more than 10% above their state's 2013 mean per area."""
    summary = CoffeeTables.read(spark, data_dir).area_summary((year, year))
    summary = _materialize_summary(summary, "rows_y1", "sales_y1", "act_sales")
    return _get_areas_above_state_avg(summary, "act_sales", factor)


def areas_above_state_avg_same_year(
    spark: SparkSession, data_dir: str, year: int = LATER_YEAR, factor: float = 1.1
) -> DataFrame:
    """Return the areas whose 2013 sales are more than 10% above their state's 2013 mean per area."""
    summary = _materialize_summary(
        _load_two_year_summary(spark, data_dir, (year, year)), "rows_y1", "sales_y1"
    )
    return _get_areas_above_state_avg(summary, "sales_y1", factor)


def trimmed_state_benchmark(
    spark: SparkSession, data_dir: str, year: int = LATER_YEAR, deviations: int = 3
) -> DataFrame:
    """Compute each state's mean sales per area in 2013, excluding outliers beyond three standard deviations."""
    return benchmarks.trimmed_state_benchmark(
        _load_two_year_summary(spark, data_dir, (year, year)), deviations
    )


def persistently_weak_areas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = COMPARED_YEARS,
) -> DataFrame:
    """Return the areas whose profit was below the mean area profit in both 2012 and 2013."""
    summary = _materialize_summary(
        _load_two_year_summary(spark, data_dir, years), *YEARLY_PROFIT_COLUMNS
    )
    return _publish_table(
        benchmarks.persistently_weak_areas(summary),
        "persistently_weak_areas",
        output_dir,
    )


def weak_area_sales_change(
    spark: SparkSession, data_dir: str, years: Years = COMPARED_YEARS
) -> DataFrame:
    """Compute the sales change from 2012 to 2013 for areas with below-average profit in both years."""
    summary = _materialize_summary(
        _load_two_year_summary(spark, data_dir, years),
        *YEARLY_PROFIT_COLUMNS,
        *YEARLY_SALES_COLUMNS
    )
    with temporary_table(
        benchmarks.persistently_weak_areas(summary), "weak_areas"
    ) as weak_areas:
        changes = stage(
            area_trends.area_sales_change(summary, weak_areas), "weak_area_sales_change"
        )
    return cast_decimals_to_double(area_trends.sort_by_steepest_decline(changes))


def strong_area_sales_growth(
    spark: SparkSession, data_dir: str, years: Years = COMPARED_YEARS
) -> DataFrame:
    """Compute sales growth from 2012 to 2013 for areas with above-average profit in both years."""
    summary = _materialize_summary(
        _load_two_year_summary(spark, data_dir, years),
        *YEARLY_PROFIT_COLUMNS,
        *YEARLY_SALES_COLUMNS
    )
    changes = area_trends.area_sales_change(
        summary, benchmarks.persistently_strong_areas(summary)
    )
    return cast_decimals_to_double(changes.drop("sales_diff"))


def area_sales_growth(
    spark: SparkSession, data_dir: str, years: Years = COMPARED_YEARS
) -> DataFrame:
    """Compute each area's percentage sales growth from 2012 to 2013."""
    return cast_decimals_to_double(
        area_trends.area_sales_growth(_load_two_year_summary(spark, data_dir, years))
    )


def top_declining_areas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = COMPARED_YEARS,
    n: int = 5,
) -> DataFrame:
    """Return the five areas with the largest profit decline from 2012 to 2013."""
    areas = area_trends.top_declining_areas(
        _load_two_year_summary(spark, data_dir, years), n
    )
    return _publish_table(areas, "top_declining_areas", output_dir)


def declining_products(
    spark: SparkSession, data_dir: str, years: Years = COMPARED_YEARS, n: int = 5
) -> DataFrame:
    """Return the products whose profit fell in the five areas with the largest decline."""
    areas = area_trends.top_declining_areas(
        _load_two_year_summary(spark, data_dir, years), n
    )
    return cast_decimals_to_double(
        area_trends.declining_products(CoffeeTables.read(spark, data_dir), areas, years)
    )


def area_product_year_pivot(
    spark: SparkSession, data_dir: str, years: Years = COMPARED_YEARS
) -> DataFrame:
    """Pivot 2012 and 2013 profit per area and product, and rank each area's products by growth."""
    return cast_decimals_to_double(
        area_trends.area_product_year_pivot(CoffeeTables.read(spark, data_dir), years)
    )


def area_profit_bridge(
    spark: SparkSession, data_dir: str, years: Years = COMPARED_YEARS
) -> DataFrame:
    """Break down each area's profit change from 2012 to 2013 by added, dropped, growing and shrinking products."""
    return cast_decimals_to_double(
        area_trends.area_profit_bridge(CoffeeTables.read(spark, data_dir), years)
    )


def states_over_budget(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Return the five states furthest above their profit budget, among those over both profit and sales budgets."""
    states = budget.states_over_budget(_load_area_summary(spark, data_dir), n)
    return _publish_table(states, "states_over_budget", output_dir)


def areas_over_budget(
    spark: SparkSession,
    data_dir: str,
    n: int = 5,
    profit_pct: float = 20,
    sales_pct: float = 15,
) -> DataFrame:
    """Return the areas more than 20% over profit budget and 15% over sales budget in the five states furthest over."""
    summary = _materialize_summary(
        _load_area_summary(spark, data_dir), *budget.BUDGET_MEASURES
    )
    return cast_decimals_to_double(
        budget.areas_over_budget(
            summary, budget.states_over_budget(summary, n), profit_pct, sales_pct
        )
    )


def area_budget_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's monthly and year-to-date sales with its budget."""
    return cast_decimals_to_double(
        budget.area_budget_year_to_date(CoffeeTables.read(spark, data_dir))
    )


def area_budget_miss_streaks(
    spark: SparkSession, data_dir: str, min_months: int = 3
) -> DataFrame:
    """Find streaks of three or more months in which an area missed its profit budget, with the shortfall."""
    return cast_decimals_to_double(
        budget.area_budget_miss_streaks(CoffeeTables.read(spark, data_dir), min_months)
    )


def top_growth_products(
    spark: SparkSession, data_dir: str, years: Years = COMPARED_YEARS, k: int = 3
) -> DataFrame:
    """Return the top three products per market by profit increase from 2012 to 2013."""
    sales = CoffeeTables.read(spark, data_dir).state_product_totals("act_profit")
    return cast_decimals_to_double(market_growth.top_growth_products(sales, years, k))


def top_growth_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = COMPARED_YEARS,
    k: int = 2,
) -> DataFrame:
    """Return the top two product types per market by sales increase from 2012 to 2013."""
    sales = CoffeeTables.read(spark, data_dir).state_product_totals("act_sales")
    return _publish_table(
        market_growth.top_growth_types(sales, years, k), "top_growth_types", output_dir
    )


def growth_type_products(
    spark: SparkSession, data_dir: str, years: Years = COMPARED_YEARS, k: int = 2
) -> DataFrame:
    """Compute the sales change per product within each market's two fastest-growing product types."""
    sales = stage(
        CoffeeTables.read(spark, data_dir).state_product_totals("act_sales"),
        "state_product_totals",
    )
    product_types = market_growth.top_growth_types(sales, years, k)
    return cast_decimals_to_double(
        market_growth.growth_type_products(sales, product_types, years)
    )


def high_margin_products(
    spark: SparkSession, data_dir: str, min_pct: float = 15
) -> DataFrame:
    """Return the coffee products with a profit margin above 15%, sorted by sales descending."""
    return cast_decimals_to_double(
        margins.high_margin_products(CoffeeTables.read(spark, data_dir), min_pct)
    )


def line_dominant_areas(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR, factor: float = 2
) -> DataFrame:
    """Return the areas where Leaves earned more than twice the profit of Beans in 2012."""
    return cast_decimals_to_double(
        margins.line_dominant_areas(CoffeeTables.read(spark, data_dir), year, factor)
    )


def lowest_marketing_states(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the five states with the lowest marketing cost relative to sales."""
    return cast_decimals_to_double(
        margins.lowest_marketing_states(_load_state_ratios(spark, data_dir), n)
    )


def highest_marketing_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Return the five states with the highest marketing cost relative to sales, with their margins."""
    states = margins.highest_marketing_states(_load_state_ratios(spark, data_dir), n)
    return _publish_table(states, "highest_marketing_states", output_dir)


def highest_margin_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Return the five states with the highest profit margin."""
    states = margins.highest_margin_states(_load_state_ratios(spark, data_dir), n)
    return _publish_table(states, "highest_margin_states", output_dir)


def avg_state_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of the state profit margins."""
    return cast_decimals_to_double(
        margins.avg_state_margin(_load_state_ratios(spark, data_dir))
    )


def marketing_justified_states(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the top five states by marketing share, flagging those with a margin above the mean of all states."""
    return cast_decimals_to_double(
        margins.marketing_justified_states(
            stage(_load_state_ratios(spark, data_dir), "state_ratios"), n
        )
    )


def low_margin_areas(
    spark: SparkSession, data_dir: str, n: int = 5, max_pct: float = 25
) -> DataFrame:
    """Return the areas with a margin below 25% in the five states with the highest marketing share."""
    summary = _materialize_summary(
        _load_area_summary(spark, data_dir), *margins.RATIO_MEASURES
    )
    states = margins.highest_marketing_states(
        margins.compute_state_ratios(filter_known_areas(summary)), n
    )
    return cast_decimals_to_double(margins.low_margin_areas(summary, states, max_pct))


def least_marketed_products(
    spark: SparkSession, data_dir: str, n: int = 5, k: int = 3
) -> DataFrame:
    """Return the three products with the lowest marketing cost in each of the five highest-margin states."""
    tables = CoffeeTables.read(spark, data_dir)
    totals = stage(
        tables.totals_by_ids(*margins.RATIO_MEASURES), "state_product_totals"
    )
    states = margins.highest_margin_states(
        margins.compute_state_ratios(totals.join(tables.states, "state_id")), n
    )
    return cast_decimals_to_double(
        margins.least_marketed_products(tables.with_names(totals), states, k)
    )


def coffee_hierarchy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, margin, marketing share and budget variance at area, state, market and total level."""
    return cast_decimals_to_double(
        margins.hierarchy_scorecard(_load_area_summary(spark, data_dir))
    )


def coffee_join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact rows and amounts dropped by joins on null or unmatched area, state and product keys."""
    return cast_decimals_to_double(
        audits.audit_unmatched_facts(CoffeeTables.read(spark, data_dir))
    )


def coffee_repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate fact rows and how much they overstate each area's sales and profit."""
    return cast_decimals_to_double(
        audits.find_duplicate_postings(read_table(spark, data_dir, COFFEE_FACTS))
    )


def sampled_state_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a deterministic 10% sample of the fact table and estimate each state's sales and profit from it."""
    tables = CoffeeTables.read(spark, data_dir)
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "fact_sample")
    )
    version = output.publish(
        {"fact_sample": sample.sample_facts(tables, seed=seed)}, seed=seed
    )
    return cast_decimals_to_double(
        sample.estimate_state_totals(tables, version.read("fact_sample"))
    )

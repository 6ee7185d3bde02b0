"""The four coffee tables and the joins between them: facts -> areas -> states, and facts -> products."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, trunc

from tillframe.functions.arithmetic import sum_if
from tillframe.functions.dates import in_years
from tillframe.operators.joins import lookup
from tillframe.operators.totals import cross_tab, sum_by
from tillframe.sources.specs import (
    COFFEE_AREAS,
    COFFEE_FACTS,
    COFFEE_MEASURES,
    COFFEE_PRODUCTS,
    COFFEE_STATES,
)
from tillframe.sources.table_set import TableSet, table_property

Years = tuple[int, int]

# Default (base year, later year) for year-over-year reports.
COMPARED_YEARS: Years = (2012, 2013)


def compare_years(
    sales: DataFrame, keys: list[str], measure: str, years: Years, prefix: str
) -> DataFrame:
    """Sum `measure` by `keys` and pivot the two years into `<prefix>_y0` and `<prefix>_y1`."""
    return cross_tab(
        sales,
        keys,
        F.year("sale_date"),
        {f"{prefix}_y0": years[0], f"{prefix}_y1": years[1]},
        measure,
    )


def filter_known_areas(summary: DataFrame) -> DataFrame:
    """Filter an `area_summary` to the rows that match both the area and state dimensions."""
    return summary.where("has_state")


class CoffeeTables(TableSet):
    """Input tables for the coffee analyses. Facts and areas grow over time; states and products are nearly static.

    Fact rows are not deduplicated. Rows with an unmatched area, state or product key are excluded from the analyses
    that need that dimension.
    """

    facts = table_property(COFFEE_FACTS)
    areas = table_property(COFFEE_AREAS)
    states = table_property(COFFEE_STATES)
    products = table_property(COFFEE_PRODUCTS)

    def where(self, condition: Column) -> Self:
        """Return a copy with the fact table filtered by `condition`."""
        return self.replace(facts=self.facts.where(condition))

    def in_years(self, *years: int) -> Self:
        """Return a copy with the fact table filtered to the given years."""
        return self.where(in_years("sale_date", *years))

    def with_area(self, area_totals: DataFrame) -> DataFrame:
        """Inner join per-area totals to the area dimension. Aggregating before the join avoids skew on hot keys."""
        return area_totals.join(self.areas, "area_id")

    def area_summary(self, years: Years = COMPARED_YEARS) -> DataFrame:
        """Aggregate the facts to one row per area id, including unmatched and null ids.

        This is the input to most area and state reports. It contains `fact_rows` and the five measures over all dates,
        `sales_y0`, `sales_y1`, `profit_y0` and `profit_y1` for the two years, `rows_y1`, and the state columns.
        `has_state` is null unless both the area and the state match. Spark prunes any columns a report does not use.
        """
        year_filters = [F.year("sale_date") == year for year in years]
        totals = self.facts.groupBy("area_id").agg(
            count("*").alias("fact_rows"),
            *[F.sum(measure).alias(measure) for measure in COFFEE_MEASURES],
            *[
                sum_if(year_filters[index], "act_sales").alias(f"sales_y{index}")
                for index in (0, 1)
            ],
            *[
                sum_if(year_filters[index], "act_profit").alias(f"profit_y{index}")
                for index in (0, 1)
            ],
            count_if(year_filters[1]).alias("rows_y1"),
        )
        states = self.states.withColumn("has_state", lit(True))
        return lookup(
            totals.join(self.areas, "area_id", "left"), {"state_id": states}, "left"
        )

    def facts_with_product(self) -> DataFrame:
        """Inner join the facts to the product dimension."""
        return lookup(self.facts, {"product_id": self.products})

    def facts_with_area(self) -> DataFrame:
        """Inner join the facts to the area dimension, adding `state_id`."""
        return lookup(self.facts, {"area_id": self.areas})

    def with_names(self, df: DataFrame) -> DataFrame:
        """Inner join `df` to the state and product dimensions on `state_id` and `product_id`."""
        return lookup(df, {"state_id": self.states, "product_id": self.products})

    def totals_by_ids(self, *measures: str) -> DataFrame:
        """Sum the facts of known areas by state id, product id and year, with `sale_date` truncated to 1 January.

        Few rows share an area, product and year, so pre-aggregating before the join would only add a shuffle.
        """
        year_start = trunc("sale_date", "year").alias("sale_date")
        return sum_by(
            self.facts_with_area(), ["state_id", "product_id", year_start], *measures
        )

    def state_product_totals(self, *measures: str) -> DataFrame:
        """Inner join `totals_by_ids` to the state and product dimensions."""
        return self.with_names(self.totals_by_ids(*measures))

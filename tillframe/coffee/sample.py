"""Fact table sampling for quick exploration, and state totals estimated from the stored sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillframe.coffee.tables import CoffeeTables, filter_known_areas
from tillframe.functions.arithmetic import decimal_lit, null_to_zero
from tillframe.operators.joins import lookup
from tillframe.operators.sampling import deterministic_sample
from tillframe.operators.totals import union_all

DEFAULT_FRACTION = 0.1


def sample_facts(
    tables: CoffeeTables, fraction: float = DEFAULT_FRACTION, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of the fact rows with a known state, enriched with the state columns."""
    sample = deterministic_sample(tables.facts, fraction, seed)
    return lookup(
        lookup(sample, {"area_id": tables.areas}), {"state_id": tables.states}
    )


def estimate_state_totals(
    tables: CoffeeTables, sample: DataFrame, fraction: float = DEFAULT_FRACTION
) -> DataFrame:
    """Extrapolate each state's sales and profit from the sample, and include the exact and sampled row counts."""
    exact_counts = filter_known_areas(tables.area_summary()).select(
        "state_name", "fact_rows"
    )
    sampled_rows = sample.select(
        "state_name", lit(True).alias("sampled"), "act_sales", "act_profit"
    )
    return (
        union_all([exact_counts, sampled_rows])
        .groupBy("state_name")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            count("sampled").alias("sample_rows"),
            (null_to_zero(F.sum("act_sales")) / decimal_lit(fraction)).alias(
                "sales_estimate"
            ),
            (null_to_zero(F.sum("act_profit")) / decimal_lit(fraction)).alias(
                "profit_estimate"
            ),
        )
    )

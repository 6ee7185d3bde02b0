"""Estimate the additional sales associated with a unit of marketing cost, controlling for budgeted sales.

One least-squares fit per state and product type: sales = intercept + a * marketing + b * budgeted sales. A fit needs
only nine sums, so Spark aggregates the facts in exact decimals and Python receives a single row per group.
"""

from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pandas_udf, struct

from tillframe.coffee.tables import CoffeeTables

VARIABLES = {"x": "act_marketing", "z": "bud_sales", "y": "act_sales"}
FIT_COLUMNS = ["intercept", "marketing_effect", "budget_effect", "r_squared"]


def _moment_sums() -> Column:
    """Aggregate the row count `n`, the sum of each variable, and the sum of each pairwise product, such as `xz`."""
    sums = {name: F.sum(column) for name, column in VARIABLES.items()}
    for first, second in combinations_with_replacement(VARIABLES, 2):
        sums[first + second] = F.sum(col(VARIABLES[first]) * col(VARIABLES[second]))
    return struct(
        count("*").alias("n"), *[total.alias(name) for name, total in sums.items()]
    )


def _solve_least_squares(moments: Column) -> Column:
    """Solve the normal equations in exact rational arithmetic.

    The determinant needs twice the 38 digits of a decimal, and doubles could not distinguish a singular system from a
    nearly singular one. The solver is nested so that it is pickled by value and executors need not import this module.
    """

    def solve(sums: dict) -> list[float | None]:
        exact_sums = {name: Fraction(value) for name, value in sums.items()}
        xx, xz, zz, xy, zy, yy = (
            exact_sums[pair]
            - exact_sums[pair[0]] * exact_sums[pair[1]] / exact_sums["n"]
            for pair in ("xx", "xz", "zz", "xy", "zy", "yy")
        )
        determinant = xx * zz - xz * xz
        if determinant == 0:
            return [None] * len(FIT_COLUMNS)
        a = (xy * zz - zy * xz) / determinant
        b = (zy * xx - xy * xz) / determinant
        intercept = (
            exact_sums["y"] - a * exact_sums["x"] - b * exact_sums["z"]
        ) / exact_sums["n"]
        return [
            float(intercept),
            float(a),
            float(b),
            float((a * xy + b * zy) / yy) if yy else None,
        ]

    @pandas_udf(", ".join(f"{name} double" for name in FIT_COLUMNS))
    def fit(groups: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            map(solve, groups.to_dict("records")), columns=FIT_COLUMNS, dtype="float64"
        )

    return fit(moments)


def fit_marketing_response(tables: CoffeeTables) -> DataFrame:
    """Fit the regression per state name and product type, using the facts where all three variables are non-null.

    All four fit columns are null if there is no unique solution. `r_squared` is also null if sales are constant.
    """
    non_null_tables = tables.replace(
        facts=tables.facts.dropna(subset=list(VARIABLES.values()))
    )
    facts = non_null_tables.with_names(non_null_tables.facts_with_area())
    group_moments = facts.groupBy("state_name", "prod_type").agg(
        _moment_sums().alias("moments")
    )
    fitted = group_moments.withColumn("fit", _solve_least_squares(col("moments")))
    return fitted.select(
        "state_name", "prod_type", col("moments.n").alias("fact_rows"), "fit.*"
    )


def marketing_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate additional sales per unit of marketing cost, controlling for budget, per state and product type."""
    return fit_marketing_response(CoffeeTables.read(spark, data_dir))

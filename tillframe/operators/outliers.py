"""Outlier-resistant means using iterative sigma clipping."""

import math
from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count_if, lit, struct

from tillframe.operators.joins import join_group_aggregates
from tillframe.operators.totals import union_all
from tillframe.sources.scratch import stage, temporary_staging

INTEGRAL_DECIMAL_TYPE = "decimal(38,0)"
# Values are split into parts of this many digits before squaring, so that a sum over 10**13 rows fits in 38 digits.
PART_DIGITS = 12


def _parts(units: Column, precision: int) -> list[Column]:
    """Split an integer into base 10**PART_DIGITS parts, least significant first."""
    base, parts = lit(Decimal(10**PART_DIGITS)), []
    for _ in range(math.ceil(precision / PART_DIGITS)):
        parts.append((units % base).cast(f"decimal({PART_DIGITS},0)"))
        units = ((units - parts[-1]) / base).cast(INTEGRAL_DECIMAL_TYPE)
    return parts


def _moment_aggregates(precision: int) -> list[Column]:
    """Build the count, sum, sum of squares, min and max aggregates over integer `units` with frequency `count`.

    The sum of squares, `squares`, is an array of coefficients for successive powers of 10**PART_DIGITS.
    """
    units = col("units")
    count = col("count")
    parts = _parts(col("units"), precision)
    products = [
        (i + j, a * b) for i, a in enumerate(parts) for j, b in enumerate(parts)
    ]
    coefficients = [
        sum(product for k, product in products if k == power)
        for power in range(2 * len(parts) - 1)
    ]
    return [
        F.sum(count).alias("kept_rows"),
        F.sum(units * count).alias("total"),
        array(*[F.sum(coefficient * count) for coefficient in coefficients]).alias(
            "squares"
        ),
        F.min(units).alias("lowest"),
        F.max(units).alias("highest"),
    ]


def _inlier_bounds(num_stddevs: int) -> Column:
    """Compute the inclusive `low` and `high` inlier bounds for one pass from a group's row of moments.

    |x - mean| <= d * stddev is equivalent to (n*x - total)^2 <= d^2 * (n*squares - total^2). This is solved with
    arbitrary-precision integers because exactness matters: if nine of ten values are equal, the tenth lies exactly
    three standard deviations from the mean.
    """

    def compute_bounds(groups: pa.Array) -> pa.Array:
        bounds = []
        for group in groups.to_pylist():
            n, total = group["kept_rows"], int(group["total"])
            sum_squares = sum(
                int(part) * 10 ** (PART_DIGITS * power)
                for power, part in enumerate(group["squares"])
            )
            scaled_radius = math.isqrt(num_stddevs**2 * (n * sum_squares - total**2))
            low = Decimal(-((scaled_radius - total) // n))
            high = Decimal((total + scaled_radius) // n)
            bounds.append((max(low, group["lowest"]), min(high, group["highest"])))
        return pa.array(
            bounds, pa.struct(dict.fromkeys(["low", "high"], pa.decimal128(38, 0)))
        )

    moments = struct("kept_rows", "total", "squares", "lowest", "highest")
    return arrow_udf(
        compute_bounds, f"low {INTEGRAL_DECIMAL_TYPE}, high {INTEGRAL_DECIMAL_TYPE}"
    )(moments)


def trimmed_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, num_stddevs: int = 3
) -> DataFrame:
    """Compute the mean of a decimal column per group, iteratively removing outliers until none remain.

    Each pass removes all values more than `num_stddevs` population standard deviations from the mean of the remaining
    values. Returns the keys, `row_count`, `kept_rows`, `mean` and the number of `passes` that removed at least one row.

    A group's remaining values always form a contiguous range, so value counts are staged once and each pass writes
    only one row per group. A group has converged when its minimum and maximum are both within the inlier bounds.
    """
    value_type = df.schema[value_col].dataType
    scale = 10**value_type.scale
    moments = _moment_aggregates(value_type.precision)
    bounds = _inlier_bounds(num_stddevs)
    has_outliers = (col("kept.low") > col("lowest")) | (
        col("kept.high") < col("highest")
    )

    with temporary_staging(df.sparkSession, "trimming") as stage_temp:
        units = (col(value_col) * scale).cast(INTEGRAL_DECIMAL_TYPE).alias("units")
        counts_df = stage_temp(
            df.where(col(value_col).isNotNull()).groupBy(*keys, units).count()
        )
        stats_df = counts_df.groupBy(*keys).agg(
            F.sum("count").alias("row_count"), *moments
        )
        converged_dfs = []
        while True:
            observation = Observation()
            stats_df = stage_temp(
                stats_df.withColumn("kept", bounds).observe(
                    observation, count_if(has_outliers).alias("unsettled")
                )
            )
            converged_dfs.append(
                stats_df.where(~has_outliers).withColumn(
                    "passes", lit(len(converged_dfs))
                )
            )
            if not observation.get["unsettled"]:
                break
            candidates_df = join_group_aggregates(
                counts_df,
                stats_df.where(has_outliers).select(*keys, "row_count", "kept"),
                keys,
            )
            inliers_df = candidates_df.where(
                col("units").between(col("kept.low"), col("kept.high"))
            )
            stats_df = inliers_df.groupBy(*keys, "row_count").agg(*moments)

        mean = col("total").cast("double") / (col("kept_rows") * scale)
        result_df = union_all(converged_dfs).select(
            *keys, "row_count", "kept_rows", mean.alias("mean"), "passes"
        )
        return stage(result_df, "trimmed_means")

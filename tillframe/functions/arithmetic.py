"""Exact arithmetic on monetary amounts and counts.

Amounts remain decimals until the final output, and all rounding is half away from zero (HALF_UP).
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, try_divide, when
from pyspark.sql.types import DecimalType

# Spark preserves six decimal places regardless of operand precision. One is reserved as a guard digit for rounding.
MAX_DECIMAL_PLACES = 5

Number = int | float | Decimal


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def decimal_lit(number: Number) -> Column:
    """Create a decimal literal. A float literal would promote the whole expression to double."""
    return lit(Decimal(str(number)))


def _divide_and_round(
    numerator: Column | str, denominator: Column | str, scale: int, factor: int
) -> Column:
    """Compute `factor * numerator / denominator`, truncate to `scale + 1` decimal places, then round to `scale`.

    Spark's decimal division rounds to as few as six places, and double rounding can be off by one in the last digit
    (12.344996 -> 12.345 -> 12.35). Subtracting the remainder first makes the division exact.
    """
    if not 0 <= scale <= MAX_DECIMAL_PLACES:
        raise ValueError(
            f"places must be between 0 and {MAX_DECIMAL_PLACES}, got {scale}"
        )
    guard_digit_unit = Decimal(1).scaleb(-(scale + 1))
    scaled = as_column(numerator) * decimal_lit(factor * 10 ** (scale + 1))
    divisor = nullif(as_column(denominator), lit(0))
    return F.round((scaled - scaled % divisor) / divisor * lit(guard_digit_unit), scale)


def ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """Divide two decimals or counts exactly, rounding once. Return null for a null operand or a zero denominator."""
    return _divide_and_round(numerator, denominator, places, factor=1)


def percent(part: Column | str, total: Column | str, places: int = 2) -> Column:
    """Return `part` as an exact percentage of `total`, rounded once, or null for a null operand or a zero `total`."""
    return _divide_and_round(part, total, places, factor=100)


def percent_change(before: Column | str, after: Column | str) -> Column:
    """Return the percentage change relative to the signed value of `before`, so -100 to -150 is +50%."""
    return percent(as_column(after) - as_column(before), before)


def exceeds_percent(
    part: Column | str, total: Column | str, threshold: Number
) -> Column:
    """Check whether the unrounded percentage is strictly above `threshold`. Return null if it is undefined."""
    total = as_column(total)
    excess = as_column(part) * 100 - total * decimal_lit(threshold)
    return when(total > 0, excess > 0).when(total < 0, excess < 0)


def precise_mean(amount: Column | str) -> Column:
    """Average amounts of up to four decimal places, keeping 18 places. `F.avg` would keep only eight."""
    return try_divide(
        F.sum(amount).cast("decimal(24,4)"), count(amount).cast("decimal(13,0)")
    )


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum `amount` over the rows matching `condition`. Return null if there are no non-null values to sum."""
    return F.sum(when(condition, as_column(amount)))


def null_to_zero(amount: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(amount, lit(0))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for final output, leaving other columns unchanged."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})

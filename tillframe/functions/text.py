"""Strict parsing of raw feed strings. Plain Spark casts would also accept formats such as '1.2e3' or '2014-1'."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

# Anchor with `\z` because `$` also matches before a trailing newline. Year 0000 is rejected as invalid.
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, without trimming or changing case."""
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or contains only spaces."""
    return text.isNull() | (trim(text) == "")


def try_cast_text(text: Column, target_type: DataType) -> Column:
    """Trim a string and cast it to a date, decimal or integer. Return null if it is blank or invalid.

    Numbers are rounded half away from zero to the scale of `target_type`, and become null if they then overflow.
    """
    trimmed = trim(text)
    if isinstance(target_type, DateType):
        return when(trimmed.rlike(DATE_PATTERN), trimmed.try_cast(target_type))
    if isinstance(target_type, DecimalType):
        return when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast(target_type))
    if isinstance(target_type, IntegralType):
        return try_cast_text(text, DecimalType(20, 0)).try_cast(target_type)
    raise TypeError(f"text cannot be converted to {target_type.simpleString()}")

"""Date filters and grouping keys. They operate only on dates, so they are independent of the session time zone."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, weekday


def in_years(column: str, *years: int) -> Column:
    """Check whether the date is in any of `years`. Uses date ranges for predicate pushdown, unlike `year(d) = y`."""
    return reduce(
        or_,
        (col(column).between(date(year, 1, 1), date(year, 12, 31)) for year in years),
    )


def is_before_year(column: str, year: int) -> Column:
    """Check whether the date is before January 1 of `year`."""
    return col(column) < date(year, 1, 1)


def week_start(column: str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(column, weekday(column))

"""Sort orders for rankings.

By default nulls sort as the largest value, the opposite of Spark's default. A product with no value for one of two
years therefore tops a growth ranking, which makes the missing data visible. Pass `nulls_first=False` to rank it last.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    isnull,
    struct,
)


@dataclass(frozen=True)
class SortOrder:
    """A sort column with its direction and null ordering."""

    column: str
    descending: bool
    nulls_first: bool

    @property
    def sort_key(self) -> Column:
        """The sort expression to pass to `orderBy`."""
        if self.descending:
            return (
                desc_nulls_first(self.column)
                if self.nulls_first
                else desc_nulls_last(self.column)
            )
        return (
            asc_nulls_first(self.column)
            if self.nulls_first
            else asc_nulls_last(self.column)
        )

    @property
    def comparable(self) -> Column:
        """A non-null comparison key in which nulls compare as largest or smallest, according to the null ordering."""
        null_is_largest = self.nulls_first == self.descending
        return struct(
            (isnull(self.column) == null_is_largest).alias("upper"),
            col(self.column).alias("value"),
        )


def descending(column: str, nulls_first: bool = True) -> SortOrder:
    """Create a descending sort order, with nulls first by default."""
    return SortOrder(column, descending=True, nulls_first=nulls_first)


def ascending(column: str, nulls_first: bool = False) -> SortOrder:
    """Create an ascending sort order, with nulls last by default."""
    return SortOrder(column, descending=False, nulls_first=nulls_first)

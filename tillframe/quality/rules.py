"""Validation rules as predicates that are true for violating rows. Null values match only the null check."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, length, lit, octet_length, replace
from pyspark.sql.types import DataType, StringType

from tillframe.operators.joins import lookup
from tillframe.sources.specs import TableSpec
from tillframe.sources.table_set import TableSet


def any_of(*conditions: Column) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, lit(False))


def size_of(value: Column, data_type: DataType) -> Column:
    """Return the UTF-8 byte length of a string, or the number of digits in an integer, excluding the sign."""
    if isinstance(data_type, StringType):
        return octet_length(value)
    return length(replace(value.cast("string"), lit("-")))


def is_out_of_domain(spec: TableSpec, column: str) -> Column:
    """Check whether the value is outside the column's allowed values. Empty strings load as null, so they pass."""
    return ~col(column).isin("", *spec.allowed[column])


def has_null(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return any_of(*map(isnull, columns))


def join_parent_tables(df: DataFrame, spec: TableSpec, parents: TableSet) -> DataFrame:
    """Left join the parent table of each foreign key, adding the indicator columns that `is_orphan` reads."""
    parent_keys = {
        column: parents[parent].select(column, lit(True).alias(f"_found_{column}"))
        for column, parent in spec.foreign_keys.items()
    }
    return lookup(df, parent_keys, "left")


def is_orphan(column: str) -> Column:
    """Check whether a non-null foreign key has no parent row. Apply to the result of `join_parent_tables`."""
    return col(column).isNotNull() & col(f"_found_{column}").isNull()

"""Lazily loaded sets of related tables, so that a job only lists and requires the files of the tables it uses."""

from collections.abc import Callable
from copy import copy
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillframe.sources.parquet import read_table
from tillframe.sources.specs import TableSpec


class TableSet:
    """Base class for a domain's tables. `open_table` loads each from a source such as a data directory or catalog."""

    def __init__(self, open_table: Callable[[TableSpec], DataFrame]):
        self.open_table = open_table

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a table set backed by a data directory."""
        return cls(partial(read_table, spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        """Look up a table by name, as referenced in foreign keys."""
        return getattr(self, name)

    def replace(self, **overrides: DataFrame) -> Self:
        """Return a copy of this set with the given tables replaced."""
        if unknown := [
            name
            for name in overrides
            if not isinstance(getattr(type(self), name, None), cached_property)
        ]:
            raise TypeError(f"{type(self).__name__} has no table {', '.join(unknown)}")
        updated = copy(self)
        vars(updated).update(overrides)
        return updated


def table_property(spec: TableSpec) -> cached_property[DataFrame]:
    """Declare a table as a lazily loaded attribute of a `TableSet`."""
    return cached_property(lambda tables: tables.open_table(spec))

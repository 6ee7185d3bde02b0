"""Reference SQL definitions for the queries.

Most queries have a `sql/<query>.sql` file in their package that defines the expected result and is not optimized for
scale. The files run on DuckDB against views named after the tables, and the tests compare each query with its SQL.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if its result is an estimate or comes from a model."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

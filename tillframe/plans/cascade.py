"""Deletes that preserve referential integrity.

Deletes follow the declared foreign keys. Cascading keys also delete the dependent rows: deleting a manager deletes
their customers. All other keys act as ON DELETE RESTRICT, so order lines are never deleted or orphaned. All affected
tables are published atomically as one version.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillframe.functions.arithmetic import decimal_lit, null_to_zero
from tillframe.operators.joins import lookup
from tillframe.operators.totals import union_all
from tillframe.retail.tables import RetailTables
from tillframe.sources.scratch import resolve_output_dir, stage
from tillframe.sources.specs import (
    MANAGERS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    RETAIL_TABLES,
    TableSpec,
)
from tillframe.sources.versions import VersionedOutput


@dataclass
class _DeleteImpact:
    """Keys of the rows that a delete would remove from each table, and of the rows that block it."""

    removed: dict[TableSpec, DataFrame]
    blockers: list[DataFrame] = field(default_factory=list)


def _trace_foreign_keys(
    tables: RetailTables, spec: TableSpec, keys: DataFrame
) -> _DeleteImpact:
    """Recursively find the rows that reference `keys`. Dependent rows include the keys of their ancestors."""
    impact = _DeleteImpact({spec: keys})
    for child in RETAIL_TABLES:
        for fk_col in [
            column
            for column, parent in child.foreign_keys.items()
            if parent == spec.name
        ]:
            child_keys = tables[child.name].select(
                *dict.fromkeys([*child.primary_key, fk_col])
            )
            dependents_df = lookup(child_keys, {fk_col: keys})
            if fk_col in child.cascading:
                child_impact = _trace_foreign_keys(tables, child, dependents_df)
                impact.removed.update(child_impact.removed)
                impact.blockers.extend(child_impact.blockers)
            else:
                impact.blockers.append(dependents_df)
    return impact


def _publish_remaining_rows(
    tables: RetailTables, impact: _DeleteImpact, output: VersionedOutput
) -> None:
    output.publish(
        {
            spec.name: lookup(
                tables[spec.name], {spec.primary_key: keys}, "left_anti"
            ).select(*spec.columns)
            for spec, keys in impact.removed.items()
        }
    )


def delete_atomically(
    tables: RetailTables, spec: TableSpec, condition: Column, output: VersionedOutput
) -> DataFrame:
    """Delete all managers, customers, products or orders that match a condition, or publish nothing if blocked.

    Returns the keys of the blocking order lines. An empty result means that the delete succeeded.
    """
    impact = _trace_foreign_keys(
        tables, spec, tables[spec.name].where(condition).select(*spec.primary_key)
    )
    if not impact.blockers:
        raise ValueError(
            f"nothing depends on {spec.name}, so a plain filter removes its rows"
        )
    blockers_df = stage(union_all(impact.blockers), "delete_blockers")
    if blockers_df.isEmpty():
        _publish_remaining_rows(tables, impact, output)
    return blockers_df


def delete_managers_individually(
    tables: RetailTables, condition: Column, output: VersionedOutput
) -> DataFrame:
    """Try to delete each matching manager independently, and return the outcome for each."""
    line_counts_df = tables.order_lines.groupBy("cust_id").count()
    region_counts_df = (
        tables.customers.join(line_counts_df, "cust_id", "left")
        .groupBy("region_id")
        .agg(count("*").alias("customers"), F.sum("count").alias("lines"))
    )
    requests_df = tables.managers.where(condition).join(
        region_counts_df, "region_id", "left"
    )
    outcomes_df = stage(
        requests_df.select(
            "region_id",
            null_to_zero("customers").alias("customers_reached"),
            null_to_zero("lines").alias("blocking_lines"),
            col("lines").isNull().alias("deleted"),
        ),
        "delete_verdicts",
    )
    _publish_remaining_rows(
        tables,
        _trace_foreign_keys(
            tables, MANAGERS, outcomes_df.where("deleted").select("region_id")
        ),
        output,
    )
    return outcomes_df


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete managers whose customers have no order lines, along with those customers. Returns one row per manager."""
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "cascade_delete")
    )
    return delete_managers_individually(
        RetailTables.read(spark, data_dir), lit(True), output
    )


def cascade_delete_blockers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    region: str = "West",
) -> DataFrame:
    """Try to delete all managers of a region atomically, and return the blocking order lines."""
    output = VersionedOutput(
        spark, resolve_output_dir(spark, output_dir, "region_delete")
    )
    blockers_df = delete_atomically(
        RetailTables.read(spark, data_dir), MANAGERS, col("region") == region, output
    )
    return blockers_df.select("region_id", *ORDER_LINES.primary_key)


def product_delete_blockers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_margin: float = 0.2,
    status: str = "Cancelled",
) -> DataFrame:
    """Try to delete all products below `min_margin` and all orders with `status`, and return the blocking order lines.

    The two deletes are independent. Each one that is not blocked writes the remaining rows to `<output_dir>/<table>`.
    """
    tables = RetailTables.read(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir, "product_delete")
    blocker_dfs = []
    delete_conditions = {
        PRODUCTS: col("margin") < decimal_lit(min_margin),
        ORDER_HEADERS: col("status") == status,
    }
    for spec, condition in delete_conditions.items():
        lines_df = delete_atomically(
            tables, spec, condition, VersionedOutput(spark, f"{output_dir}/{spec.name}")
        )
        blocker_dfs.append(
            lines_df.select(
                lit(spec.name).alias("table_name"), *ORDER_LINES.primary_key
            )
        )
    return union_all(blocker_dfs)

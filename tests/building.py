"""Builders for small test datasets. All rows are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from tillframe.sources import specs

Row = dict[str, object] | tuple


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(data_type, TimestampNTZType) and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value


def build_arrow_table(schema: StructType, rows: list[Row]) -> pa.Table:
    """Build an Arrow table from tuples of the leading columns or dicts keyed by column name.

    Omitted columns are null. Decimals, dates and timestamps may be given as strings.
    """
    dict_rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in dict_rows)
    typed_rows = [
        {
            field.name: _coerce_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in dict_rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema_ddl: str, rows: list[Row]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(build_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: list[Row]) -> str:
    """Write one Parquet file per table to ``data_dir``. Omitted tables are written empty."""
    assert set(tables) <= {spec.name for spec in specs.ALL_TABLES}
    data_dir.mkdir(parents=True, exist_ok=True)
    for spec in specs.ALL_TABLES:
        pq.write_table(
            build_arrow_table(spec.schema, tables.get(spec.name, [])),
            data_dir / f"{spec.name}.parquet",
        )
    return str(data_dir)


def write_multi_file_tables(data_dir: Path, **tables: list[Row]) -> str:
    """Write each table to ``data_dir``, distributing its rows round-robin across three part files."""
    for spec in specs.ALL_TABLES:
        for file_index in range(3):
            append_file(data_dir, spec, tables[spec.name][file_index::3])
    return str(data_dir)


def append_file(data_dir: Path, spec: specs.TableSpec, rows: list[Row]) -> None:
    """Append a part file to a table stored as a directory."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(spec.schema, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def make_fact(
    area: int | None, year: int | None, product: int | None = 1, **measures: object
) -> dict:
    """Build a coffee fact row for a sale on 15 June of ``year``, posted the next day."""
    sale_date = f"{year}-06-15" if year else None
    return {
        "area_id": area,
        "product_id": product,
        "sale_date": sale_date,
        "posted_at": f"{year or 2013}-06-16",
        **measures,
    }


def make_order_line(
    order: int | None,
    customer: int | None,
    product: int | None,
    sales: object = None,
    **overrides: object,
) -> dict:
    """Build an order line row."""
    return {
        "order_id": order,
        "cust_id": customer,
        "prod_id": product,
        "line_sales": sales,
        **overrides,
    }


def record(record_id: int, day: int, row: dict) -> dict:
    """Build a change feed record dated on the given day of January 2014."""
    return {"record_id": record_id, "changed_at": f"2014-01-{day:02d}", **row}


def _generate_dirty_coffee_tables(rng: random.Random) -> dict[str, list[Row]]:
    choice = rng.choice
    names = [
        "Alder",
        "Alder",
        "alder",
        "Alder ",
        "Ébène",
        "Zelkova",
        "",
        None,
        None,
        "Birch",
        "Cedar",
        "Yew",
    ]
    dates = [
        None,
        "2011-03-01",
        "2011-12-31",
        "2012-01-01",
        "2012-02-29",
        "2012-12-31",
        "2013-01-01",
        "2013-03-09",
    ]
    dates += ["2013-12-31", "2014-01-01"]
    amounts = [None, 0, 0, 10, 10, 20, 40, -10, 80, "0.0001", "33.3333"]
    product_lines = ["Beans", "Leaves", "Leaves", "beans", None]
    facts = [
        (
            choice([None, 999, *range(-3, 40)]),
            choice([None, 999, *range(8)]),
            choice(dates),
            choice(amounts),
            choice([*amounts, -20, -40, -80]),
            choice(amounts),
            choice([None, 0, 10, 20, -10]),
            choice([None, 0, 5, -5]),
            choice(
                [
                    "2012-12-31 23:59:59.999999",
                    "2013-01-01",
                    "2013-03-10 02:30",
                    "2014-01-01",
                    datetime.max,
                ]
            ),
        )
        for _ in range(600)
    ]
    return {
        "coffee_states": [
            (key, name, choice(["North", "South", "north", None]))
            for key, name in enumerate(names)
        ],
        "coffee_areas": [
            (key, choice([None, 99, *range(len(names))])) for key in range(-3, 42)
        ],
        "coffee_products": [
            (
                key,
                choice(names),
                choice(["Tea", "Coffee", "Chai", None]),
                choice(product_lines),
            )
            for key in range(9)
        ],
        "coffee_facts": facts + facts[:40],
    }


def _generate_dirty_retail_tables(rng: random.Random) -> dict[str, list[Row]]:
    choice = rng.choice

    def sample_value(
        common_values: list | tuple | range, *edge_cases: object
    ) -> object:
        return (
            choice([None, *edge_cases]) if rng.random() < 0.1 else choice(common_values)
        )

    def make_customer(key: int | None) -> tuple:
        name = sample_value(
            ["Ash", "ash", "Ash ", "Elm", "Fir", "Oak", "Pine", "Yew"], "", "é" * 18
        )
        address = (
            sample_value(["Upland"], "", "x" * 21),
            sample_value(["Ford"], 'a,"b"\r\n'),
            sample_value([501, -99999], 100000),
        )
        return (
            key,
            name,
            sample_value(range(-1, 5), 12, 77),
            *address,
            sample_value(specs.SEGMENTS, "", "corporate"),
        )

    def sample_line_keys() -> tuple:
        return (
            sample_value(order_ids, 5),
            sample_value(range(-2, 22), 999),
            sample_value(range(-2, 12), 999),
        )

    def build_feed(rows: list[tuple]) -> list[tuple]:
        record_ids = rng.sample(range(10_000), len(rows))
        records = [
            (record_id, datetime(2014, 1, 1 + rng.randrange(3)), *row)
            for record_id, row in zip(record_ids, rows)
        ]
        return records + records[::7]

    order_ids = range(2**40, 2**40 + 60)
    dates = [
        "1969-12-31",
        "2010-12-31",
        "2011-01-01",
        "2011-12-31",
        "2012-01-02",
        "2012-01-08",
        "2013-01-01",
    ]
    statuses = [
        None,
        "Returned",
        "Returned",
        "returned",
        "Returned ",
        "",
        "Open",
        "Partly Returned",
    ]
    lines = [
        (
            *sample_line_keys(),
            sample_value(specs.PRIORITIES, "", "low", "x" * 16),
            sample_value([0, "0.10", 1], "9.99", "-0.50"),
            sample_value(specs.SHIP_MODES, "", " Regular Air"),
            sample_value(dates),
            sample_value(dates),
            sample_value([0, 1], "-999.99"),
            sample_value([1, 2, 3], 0, -1, 2**40),
            sample_value([0, 10, 11, 20, -10], "999999.99"),
        )
        for _ in range(300)
    ]
    feed_lines = [
        (
            *choice(
                [
                    sample_line_keys(),
                    choice(lines[:20])[:3],
                    (order_ids[0], 1, choice(range(5))),
                ]
            ),
            sample_value(specs.PRIORITIES, "", "low", "é" * 8),
            sample_value(["0.05", " 0.125 ", "-0.005", "  "], "9.995", "5%", ".5"),
            sample_value(specs.SHIP_MODES, "", " "),
            sample_value(
                ["2012-02-29", " 2013-01-01 "], "2013-02-29", "2013-1-1", "2013-01-01\n"
            ),
            sample_value(["2013-01-05", "0001-01-01", ""], "unknown"),
            sample_value(["1.005", "999.994", "007"], "999.995", "+1", "1."),
            sample_value(
                ["1", "2.5", "-2.5", "9223372036854775807"], "9223372036854775808", "٣"
            ),
            sample_value(["10", "0.004"], "1.2e3", "NaN", "\t5"),
        )
        for _ in range(150)
    ]
    return {
        "managers": [
            *[
                (
                    key,
                    sample_value(["West", "West", "East"], "North", ""),
                    choice(["Ash", "Elm", None]),
                )
                for key in range(-1, 6)
            ],
            (6, "East", "é" * 6),
            (12, "South", "Fir"),
        ],
        "products": [
            (
                key,
                sample_value(
                    [
                        "Pen",
                        "Pen",
                        "pen",
                        "Ink X2",
                        "Desk\n4",
                        "Lamp ٣",
                        "Mat",
                        "Box",
                        "Cup",
                    ],
                    "",
                    "x" * 101,
                ),
                sample_value(specs.CATEGORIES, "", "furniture"),
                sample_value(["Filing", "filing", "Émail", "Seating", "Zips"], ""),
                sample_value(specs.CONTAINERS, "Crate"),
                sample_value([10, 10, 0, "3.33"], -10),
                sample_value(["0.5", "0.125", 0], "-0.25"),
            )
            for key in range(-2, 14)
        ],
        "order_headers": [(key, choice(statuses)) for key in order_ids[:-4]],
        "customers": [make_customer(key) for key in range(-2, 26)],
        "order_lines": lines + lines[:25] + [(*row[:-1], 7) for row in lines[20:35]],
        "customer_feed": build_feed(
            [make_customer(sample_value(range(20, 32))) for _ in range(60)]
        ),
        "order_status_feed": build_feed(
            [(sample_value(order_ids, 5, 6), choice(statuses)) for _ in range(120)]
        ),
        "order_line_feed": build_feed(feed_lines),
    }


def generate_dirty_tables(seed: int) -> dict[str, list[Row]]:
    """Generate deliberately dirty data for all twelve tables, using low-cardinality values to make edge cases common.

    Covers ties, zero sums, nulls, duplicate and missing names, orphan keys, duplicate rows and unparseable strings.
    """
    rng = random.Random(seed)
    return {**_generate_dirty_coffee_tables(rng), **_generate_dirty_retail_tables(rng)}

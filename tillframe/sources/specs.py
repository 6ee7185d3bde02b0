"""Table specifications: schemas and the constraints enforced by loads and data quality checks."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(14, 4)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints. Nulls satisfy every constraint except the primary key.

    `max_size` counts UTF-8 bytes for strings and digits, excluding the sign, for integers. `allowed` values must match
    exactly. `foreign_keys` maps a column to the parent table whose primary key has the same name. Deleting a parent row
    cascades to its child rows if the column is listed in `cascading`, and is restricted otherwise.
    """

    name: str
    columns: Mapping[str, DataType]
    primary_key: tuple[str, ...] = ()
    max_size: Mapping[str, int] = field(default_factory=dict)
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    cascading: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema, all nullable."""
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


COFFEE_STATES = TableSpec(
    "coffee_states",
    {"state_id": LONG, "state_name": TEXT, "market": TEXT},
    ("state_id",),
)
COFFEE_AREAS = TableSpec(
    "coffee_areas", {"area_id": LONG, "state_id": LONG}, ("area_id",)
)
COFFEE_PRODUCTS = TableSpec(
    "coffee_products",
    {"product_id": LONG, "prod_name": TEXT, "prod_type": TEXT, "prod_line": TEXT},
    ("product_id",),
)
COFFEE_MEASURES = (
    "act_sales",
    "act_profit",
    "act_marketing",
    "bud_sales",
    "bud_profit",
)
COFFEE_FACTS = TableSpec(
    "coffee_facts",
    {
        "area_id": LONG,
        "product_id": LONG,
        "sale_date": DATE,
        **dict.fromkeys(COFFEE_MEASURES, AMOUNT),
        "posted_at": TIMESTAMP,
    },
)
COFFEE_TABLES = (COFFEE_FACTS, COFFEE_AREAS, COFFEE_STATES, COFFEE_PRODUCTS)

# Allowed values for the six categorical retail columns.
REGIONS = ("East", "South", "Central", "West")
CATEGORIES = ("Technology", "Furniture", "Office Supplies")
CONTAINERS = (
    "Jumbo Box",
    "Jumbo Drum",
    "Large Box",
    "Medium Box",
    "Small Box",
    "Small Pack",
    "Wrap Bag",
)
SEGMENTS = ("Consumer", "Corporate", "Home Office", "Small Business")
PRIORITIES = ("Critical", "High", "Medium", "Low", "Not Specified")
SHIP_MODES = ("Regular Air", "Express Air", "Delivery Truck")

MANAGERS = TableSpec(
    "managers",
    {"region_id": LONG, "region": TEXT, "manager": TEXT},
    primary_key=("region_id",),
    max_size={"region": 10, "manager": 10},
    allowed={"region": REGIONS},
)
PRODUCTS = TableSpec(
    "products",
    {
        "prod_id": LONG,
        "prod_name": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "container": TEXT,
        "unit_price": DecimalType(7, 2),
        "margin": DecimalType(5, 3),
    },
    primary_key=("prod_id",),
    max_size={"prod_name": 100, "category": 30, "subcategory": 30, "container": 20},
    allowed={"category": CATEGORIES, "container": CONTAINERS},
)
ORDER_HEADERS = TableSpec(
    "order_headers",
    {"order_id": LONG, "status": TEXT},
    primary_key=("order_id",),
    max_size={"status": 10},
)
CUSTOMERS = TableSpec(
    "customers",
    {
        "cust_id": LONG,
        "cust_name": TEXT,
        "region_id": LONG,
        "state": TEXT,
        "city": TEXT,
        "zip": IntegerType(),
        "segment": TEXT,
    },
    primary_key=("cust_id",),
    max_size={
        "cust_name": 35,
        "region_id": 1,
        "state": 20,
        "city": 20,
        "zip": 5,
        "segment": 15,
    },
    allowed={"segment": SEGMENTS},
    foreign_keys={"region_id": MANAGERS.name},
    cascading=("region_id",),
)
ORDER_LINES = TableSpec(
    "order_lines",
    {
        "order_id": LONG,
        "cust_id": LONG,
        "prod_id": LONG,
        "priority": TEXT,
        "discount": DecimalType(3, 2),
        "ship_mode": TEXT,
        "order_date": DATE,
        "ship_date": DATE,
        "ship_cost": DecimalType(5, 2),
        "qty": LONG,
        "line_sales": DecimalType(8, 2),
    },
    primary_key=("order_id", "cust_id", "prod_id"),
    max_size={"priority": 15, "ship_mode": 15},
    allowed={"priority": PRIORITIES, "ship_mode": SHIP_MODES},
    foreign_keys={
        "order_id": ORDER_HEADERS.name,
        "cust_id": CUSTOMERS.name,
        "prod_id": PRODUCTS.name,
    },
)
RETAIL_TABLES = (MANAGERS, PRODUCTS, ORDER_HEADERS, CUSTOMERS, ORDER_LINES)

# A CDC record has these metadata columns followed by the full new row. Records that share a record_id are duplicates.
CDC_METADATA_COLUMNS = {"record_id": LONG, "changed_at": TIMESTAMP}
# Changes to the same key are ordered by these columns; the greatest is the latest.
CDC_ORDER_COLUMNS = ("changed_at", "record_id")

CUSTOMER_FEED = TableSpec(
    "customer_feed", {**CDC_METADATA_COLUMNS, **CUSTOMERS.columns}
)
ORDER_STATUS_FEED = TableSpec(
    "order_status_feed", {**CDC_METADATA_COLUMNS, **ORDER_HEADERS.columns}
)
ORDER_LINE_FEED = TableSpec(
    "order_line_feed",
    {
        **CDC_METADATA_COLUMNS,
        **{
            name: LONG if name in ORDER_LINES.primary_key else TEXT
            for name in ORDER_LINES.columns
        },
    },
)

ALL_TABLES = (
    *COFFEE_TABLES,
    *RETAIL_TABLES,
    CUSTOMER_FEED,
    ORDER_STATUS_FEED,
    ORDER_LINE_FEED,
)

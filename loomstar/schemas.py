"""Declared schemas and table specifications of the marketplace warehouse.

Every table is a flat ``StructType``. Sources are read with these schemas so a
drifted export fails at the scan instead of deep inside a join, and every
column is declared nullable so that the quality checks can see the faults.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PRICE = T.DecimalType(15, 2)

ORDER_COLUMNS = ["order_id", "order_created_date", "order_completion_date", "order_status"]
CRAFTSMAN_COLUMNS = [
    "craftsman_id", "craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "product_description", "product_type", "product_price",
]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
]

# The conformed order row every shop is reduced to, in conformed order.
WIDE_COLUMNS = ORDER_COLUMNS + CRAFTSMAN_COLUMNS + PRODUCT_COLUMNS + CUSTOMER_COLUMNS

# Every conformed column must be filled except the completion date.
REQUIRED_COLUMNS = [c for c in WIDE_COLUMNS if c != "order_completion_date"]

_TYPES = {
    "order_id": T.LongType(),
    "order_created_date": T.DateType(),
    "order_completion_date": T.DateType(),
    "order_status": T.StringType(),
    "craftsman_id": T.LongType(),
    "craftsman_name": T.StringType(),
    "craftsman_address": T.StringType(),
    "craftsman_birthday": T.DateType(),
    "craftsman_email": T.StringType(),
    "product_id": T.LongType(),
    "product_name": T.StringType(),
    "product_description": T.StringType(),
    "product_type": T.StringType(),
    "product_price": PRICE,
    "customer_id": T.LongType(),
    "customer_name": T.StringType(),
    "customer_address": T.StringType(),
    "customer_birthday": T.DateType(),
    "customer_email": T.StringType(),
    "load_dttm": T.TimestampType(),
}


def struct_of(columns: list[str]) -> T.StructType:
    """A nullable ``StructType`` for known column names."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


WIDE_SCHEMA = struct_of(WIDE_COLUMNS)

# Declared schemas of the eight shop exports.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "src1_wide": WIDE_SCHEMA,
    "src2_masters_products": struct_of(CRAFTSMAN_COLUMNS + PRODUCT_COLUMNS),
    "src2_orders_customers": struct_of(
        ["order_id", "product_id", "craftsman_id", "customer_id"]
        + ORDER_COLUMNS[1:]
        + CUSTOMER_COLUMNS[1:]
    ),
    "src3_orders": struct_of(
        ["order_id", "product_id", "craftsman_id", "customer_id"]
        + ORDER_COLUMNS[1:]
        + PRODUCT_COLUMNS[1:]
    ),
    "src3_craftsmen": struct_of(CRAFTSMAN_COLUMNS),
    "src3_customers": struct_of(CUSTOMER_COLUMNS),
    "ext_products_orders": struct_of(
        ORDER_COLUMNS + CRAFTSMAN_COLUMNS + PRODUCT_COLUMNS + ["customer_id"]
    ),
    "ext_customers": struct_of(CUSTOMER_COLUMNS),
}

# The order table of each shop, by the shop's name in reports.
SHOP_ORDER_TABLES = {
    "shop1": "src1_wide",
    "shop2": "src2_orders_customers",
    "shop3": "src3_orders",
    "acquired": "ext_products_orders",
}
SHOPS = list(SHOP_ORDER_TABLES)

FACT_COLUMNS = [
    "order_id", "product_id", "craftsman_id", "customer_id",
    "order_created_date", "order_completion_date", "order_status", "load_dttm",
]

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "d_craftsman": struct_of(CRAFTSMAN_COLUMNS + ["load_dttm"]),
    "d_product": struct_of(PRODUCT_COLUMNS + ["load_dttm"]),
    "d_customer": struct_of(CUSTOMER_COLUMNS + ["load_dttm"]),
    "f_order": struct_of(FACT_COLUMNS),
}


@dataclass(frozen=True)
class TableSpec:
    """How a warehouse table is keyed and maintained as a type 1 table."""

    table: str
    entity: str
    id_column: str
    business_key: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def attributes(self) -> list[str]:
        """Business key then tracked columns: the tuple a batch offers."""
        return list(self.business_key) + list(self.tracked)

    @property
    def columns(self) -> list[str]:
        """Stored column order."""
        return list(WAREHOUSE_SCHEMAS[self.table].names)


CRAFTSMAN = TableSpec(
    "d_craftsman", "craftsman", "craftsman_id",
    ("craftsman_name", "craftsman_email"), ("craftsman_address", "craftsman_birthday"),
)
PRODUCT = TableSpec(
    "d_product", "product", "product_id",
    ("product_name", "product_description", "product_price"), ("product_type",),
)
CUSTOMER = TableSpec(
    "d_customer", "customer", "customer_id",
    ("customer_name", "customer_email"), ("customer_address", "customer_birthday"),
)
DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)

# The fact's business key is the three surrogate keys and the creation date.
FACT_KEY = ("product_id", "craftsman_id", "customer_id", "order_created_date")
FACT_TRACKED = ("order_status", "order_completion_date")
FACT = TableSpec("f_order", "order", "order_id", FACT_KEY, FACT_TRACKED)


# The five order statuses the report counts, with the mart column of each.
STATUS_COUNT_COLUMNS = {
    "created": "count_order_created",
    "in progress": "count_order_in_progress",
    "delivery": "count_order_delivery",
    "done": "count_order_done",
    "not done": "count_order_not_done",
}

MART_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("customer_name", T.StringType(), False),
    T.StructField("customer_address", T.StringType(), False),
    T.StructField("customer_birthday", T.DateType(), False),
    T.StructField("customer_email", T.StringType(), False),
    T.StructField("customer_money", T.DecimalType(15, 2), False),
    T.StructField("platform_money", T.LongType(), False),
    T.StructField("count_order", T.LongType(), False),
    T.StructField("avg_price_order", T.DecimalType(10, 2), False),
    T.StructField("median_time_order_completed", T.DecimalType(10, 1), True),
    T.StructField("top_product_type", T.StringType(), False),
    T.StructField("top_craftsman_id", T.LongType(), False),
    T.StructField("count_order_created", T.LongType(), False),
    T.StructField("count_order_in_progress", T.LongType(), False),
    T.StructField("count_order_delivery", T.LongType(), False),
    T.StructField("count_order_done", T.LongType(), False),
    T.StructField("count_order_not_done", T.LongType(), False),
    T.StructField("report_period", T.StringType(), False),
])
MART_COLUMNS = MART_SCHEMA.names
# Columns the mart declares NOT NULL.
MART_REQUIRED = [f.name for f in MART_SCHEMA.fields if not f.nullable]

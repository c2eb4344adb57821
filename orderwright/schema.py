"""Declared schemas of the landed feeds and specs of the three stored tables.

Feeds are read under these schemas, never inferred: every delivered field is text
(ids arrive as integers), followed by the landing columns that say where and when a
record landed. File order of a feed is (``src_file``, ``src_line``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LANDING_COLUMNS = ("src_file", "src_line", "landed_at")
RECORD_KEY = ("src_file", "src_line")


def _landing() -> list[T.StructField]:
    return [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]


CUST_FEED_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("is_active", T.StringType()),
        *_landing(),
    ]
)

ORDER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_ts", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.StringType()),
        T.StructField("currency", T.StringType()),
        *_landing(),
    ]
)

ITEM_FEED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("category", T.StringType()),
        *_landing(),
    ]
)

FEED_SCHEMAS = {
    "cust_feed": CUST_FEED_SCHEMA,
    "order_feed": ORDER_FEED_SCHEMA,
    "item_feed": ITEM_FEED_SCHEMA,
}

# Text columns of the CSV feeds that lose missing-value markers. The order feed is
# JSON, where an empty string is a real value, so it keeps its text.
CSV_TEXT_COLUMNS = {
    "cust_feed": ("email", "full_name", "signup_date", "country_code", "is_active"),
    "item_feed": ("sku", "quantity", "unit_price", "category"),
}


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its typed columns, key, required columns and parent."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    parent: tuple[str, str] | None = None  # (parent table, reference column)
    max_lengths: tuple[tuple[str, int], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CUSTOMERS = TableSpec(
    name="customers",
    schema=T.StructType(
        [
            T.StructField("customer_id", T.IntegerType()),
            T.StructField("email", T.StringType()),
            T.StructField("full_name", T.StringType()),
            T.StructField("signup_date", T.DateType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("is_active", T.BooleanType()),
        ]
    ),
    key=("customer_id",),
    required=("customer_id",),
    max_lengths=(("country_code", 2),),
)

ORDERS = TableSpec(
    name="orders",
    schema=T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("customer_id", T.IntegerType()),
            T.StructField("order_ts", T.TimestampType()),
            T.StructField("status", T.StringType()),
            T.StructField("total_amount", T.DecimalType(12, 2)),
            T.StructField("currency", T.StringType()),
        ]
    ),
    key=("order_id",),
    required=("order_id", "customer_id", "order_ts", "status", "total_amount"),
    parent=("customers", "customer_id"),
    max_lengths=(("currency", 3),),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("sku", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("unit_price", T.DecimalType(12, 2)),
            T.StructField("category", T.StringType()),
        ]
    ),
    key=("order_id", "line_no"),
    required=("order_id", "line_no", "sku", "quantity", "unit_price"),
    parent=("orders", "order_id"),
)

TABLES = {spec.name: spec for spec in (CUSTOMERS, ORDERS, ORDER_ITEMS)}
TABLE_ORDER = ("customers", "orders", "order_items")  # parents first

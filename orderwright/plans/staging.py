"""Named jobs over the staged feeds: each cleaning rule on its own, conforming, and
the two deduplication and orphan steps. Every job is a function of
``(spark, feed_dir)`` returning a DataFrame; ``feed_dir`` holds the landed feed
tables ``cust_feed``, ``order_feed`` and ``item_feed``.

Jobs that report "one row per landed record" collapse copies of a record
(identical rows with the same ``src_file``, ``src_line``) with ``distinct_records``
after projecting only the columns they need, so the shuffle carries narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.functions import clean_email
from orderwright.functions.domain import normalize_status_sql
from orderwright.functions.numeric import to_money_sql
from orderwright.functions.temporal import to_utc_date_sql, to_utc_timestamp_mixed_sql
from orderwright.functions.text import clean_email_sql, missing_to_null_sql, normalize_email_sql
from orderwright.operators.conform import (
    conversion_violations,
    missing_token_hits,
    stage_customers,
    stage_order_items,
    stage_orders,
)
from orderwright.operators.dedup import distinct_records, keep_first
from orderwright.operators.orphans import keep_referenced
from orderwright.plans.feeds_sql import STATUS_SQL, query
from orderwright.plans.load import build_load, clean_customers
from orderwright.functions.text import MISSING_TOKENS
from orderwright.schema import CSV_TEXT_COLUMNS, RECORD_KEY
from orderwright.sources import read_cust_feed, read_item_feed, read_order_feed


def null_missing_tokens(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cells of the CSV feeds (customers, order lines) whose text is a missing-value
    marker such as '' or 'NA' and so becomes NULL, with the original text."""
    return missing_token_hits(read_cust_feed(spark, feed_dir), "cust_feed").unionByName(
        missing_token_hits(read_item_feed(spark, feed_dir), "item_feed")
    )


CUSTOMER_COLUMNS = ("customer_id", "email", "full_name", "signup_date", "country_code", "is_active")
ORDER_COLUMNS = ("order_id", "customer_id", "order_ts", "status", "total_amount", "currency")
ITEM_COLUMNS = ("order_id", "line_no", "sku", "quantity", "unit_price", "category")


def conform_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every landed customer record with its fields in their stored types."""
    staged = stage_customers(read_cust_feed(spark, feed_dir))
    return distinct_records(staged.select(*CUSTOMER_COLUMNS, *RECORD_KEY))


def conform_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every landed order record with its fields in their stored types."""
    staged = stage_orders(read_order_feed(spark, feed_dir))
    return distinct_records(staged.select(*ORDER_COLUMNS, *RECORD_KEY))


def conform_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every landed order-line record with its fields in their stored types."""
    staged = stage_order_items(read_item_feed(spark, feed_dir))
    return distinct_records(staged.select(*ITEM_COLUMNS, *RECORD_KEY))


def conform_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every delivered value that was present but cannot be stored in its type or
    length, across all three feeds: the condition that stops a load."""
    parts = [
        conversion_violations(stage_customers(read_cust_feed(spark, feed_dir)), "customers"),
        conversion_violations(stage_orders(read_order_feed(spark, feed_dir)), "orders"),
        conversion_violations(stage_order_items(read_item_feed(spark, feed_dir)), "order_items"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _records(feed: DataFrame, *exprs: str) -> DataFrame:
    return distinct_records(feed.selectExpr(*[f"`{k}`" for k in RECORD_KEY], *exprs))


def normalize_signup_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Signup date text next to the UTC calendar date it denotes."""
    text = missing_to_null_sql("signup_date")
    return _records(
        read_cust_feed(spark, feed_dir),
        f"{text} AS signup_date_text",
        f"{to_utc_date_sql(text)} AS signup_date",
    )


def lowercase_email(spark: SparkSession, feed_dir: str) -> DataFrame:
    """E-mail text next to its lower-cased form (nothing trimmed or validated)."""
    text = missing_to_null_sql("email")
    return _records(
        read_cust_feed(spark, feed_dir),
        f"{text} AS email_text",
        f"{normalize_email_sql(text)} AS email_lower",
    )


def validate_email(spark: SparkSession, feed_dir: str) -> DataFrame:
    """E-mail text next to the cleaned address: lower-cased, NULL unless it has the
    accepted shape."""
    text = missing_to_null_sql("email")
    return _records(
        read_cust_feed(spark, feed_dir),
        f"{text} AS email_text",
        f"{clean_email_sql(text)} AS email",
    )


def normalize_order_ts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order timestamp text next to the UTC instant it denotes."""
    return _records(
        read_order_feed(spark, feed_dir),
        "order_ts AS order_ts_text",
        f"{to_utc_timestamp_mixed_sql('order_ts')} AS order_ts",
    )


def normalize_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivered status next to the coerced one (five known values or 'unknown')."""
    return _records(
        read_order_feed(spark, feed_dir),
        "status AS status_text",
        f"{normalize_status_sql('status')} AS status",
    )


def absolute_price(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Unit price text, its converted value and its absolute value."""
    text = missing_to_null_sql("unit_price")
    price = to_money_sql(text)
    return _records(
        read_item_feed(spark, feed_dir),
        f"{text} AS unit_price_text",
        f"{price} AS unit_price",
        f"abs({price}) AS abs_price",
    )


def _dedup(spark: SparkSession, feed_dir: str, keep_null: bool) -> DataFrame:
    staged = stage_customers(read_cust_feed(spark, feed_dir)).select("customer_id", "email", *RECORD_KEY)
    cleaned = staged.withColumn("email", clean_email("email"))
    if keep_null:
        # Every record with a NULL e-mail stays, once per record.
        firsts = keep_first(cleaned.where(F.col("email").isNotNull()), ["email"], RECORD_KEY)
        nulls = distinct_records(cleaned.where(F.col("email").isNull()))
        return firsts.unionByName(nulls)
    return clean_customers(staged.select("customer_id", "email", *RECORD_KEY))


def dedup_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One customer record per cleaned e-mail: the first in file order; all NULL
    e-mails count as one e-mail."""
    return _dedup(spark, feed_dir, keep_null=False).select("customer_id", "email", *RECORD_KEY)


def dedup_customers_keep_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """As ``dedup_customers``, but every record with a NULL cleaned e-mail is kept."""
    return _dedup(spark, feed_dir, keep_null=True).select("customer_id", "email", *RECORD_KEY)


def drop_orphan_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order records whose customer survived deduplication."""
    survivors = _dedup(spark, feed_dir, keep_null=False)
    orders = stage_orders(read_order_feed(spark, feed_dir)).select("order_id", "customer_id", *RECORD_KEY)
    kept = keep_referenced(orders, survivors, "customer_id")
    return distinct_records(kept.select("order_id", "customer_id", *RECORD_KEY))


def drop_orphan_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order-line records whose order survived the orphan drop of orders."""
    load = build_load(
        read_cust_feed(spark, feed_dir), read_order_feed(spark, feed_dir), read_item_feed(spark, feed_dir)
    )
    items = stage_order_items(read_item_feed(spark, feed_dir)).select("order_id", "line_no", *RECORD_KEY)
    return distinct_records(keep_referenced(items, load.orders, "order_id"))


__all__ = [
    "absolute_price",
    "conform_customers",
    "conform_order_items",
    "conform_orders",
    "conform_violations",
    "dedup_customers",
    "dedup_customers_keep_null",
    "drop_orphan_items",
    "drop_orphan_orders",
    "lowercase_email",
    "normalize_order_ts",
    "normalize_signup_date",
    "normalize_status",
    "null_missing_tokens",
    "validate_email",
]


# Reference SQL (DuckDB) of the jobs above, used by the tests.

def _token_cells_sql() -> str:
    listed = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
    parts = [
        f"SELECT '{table}' AS table_name, src_file, src_line, '{c}' AS column_name, {c} AS raw_value "
        f"FROM {table} WHERE {c} IN ({listed})"
        for table, columns in CSV_TEXT_COLUMNS.items()
        for c in columns
    ]
    return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ")"


NULL_MISSING_TOKENS_SQL = _token_cells_sql()
CONFORM_CUSTOMERS_SQL = query(
    "SELECT customer_id, email, full_name, signup_date, country_code, is_active, src_file, src_line FROM c_records"
)
CONFORM_ORDERS_SQL = query(
    "SELECT order_id, customer_id, order_ts, status, total_amount, currency, src_file, src_line FROM o_records"
)
CONFORM_ORDER_ITEMS_SQL = query(
    "SELECT order_id, line_no, sku, quantity, unit_price, category, src_file, src_line FROM i_records"
)
CONFORM_VIOLATIONS_SQL = query(
    """SELECT 'customers' AS table_name, src_file, src_line, 'customer_id' AS column_name,
          CAST(raw_customer_id AS VARCHAR) AS raw_value
   FROM c_records WHERE raw_customer_id IS NOT NULL AND customer_id IS NULL
   UNION ALL SELECT 'customers', src_file, src_line, 'signup_date', raw_signup_date
   FROM c_records WHERE raw_signup_date IS NOT NULL AND signup_date IS NULL
   UNION ALL SELECT 'customers', src_file, src_line, 'is_active', raw_is_active
   FROM c_records WHERE raw_is_active IS NOT NULL AND is_active IS NULL
   UNION ALL SELECT 'customers', src_file, src_line, 'country_code', country_code
   FROM c_records WHERE length(country_code) > 2
   UNION ALL SELECT 'orders', src_file, src_line, 'customer_id', CAST(raw_customer_id AS VARCHAR)
   FROM o_records WHERE raw_customer_id IS NOT NULL AND customer_id IS NULL
   UNION ALL SELECT 'orders', src_file, src_line, 'order_ts', raw_order_ts
   FROM o_records WHERE raw_order_ts IS NOT NULL AND order_ts IS NULL
   UNION ALL SELECT 'orders', src_file, src_line, 'total_amount', raw_total_amount
   FROM o_records WHERE raw_total_amount IS NOT NULL AND total_amount IS NULL
   UNION ALL SELECT 'orders', src_file, src_line, 'currency', currency
   FROM o_records WHERE length(currency) > 3
   UNION ALL SELECT 'order_items', src_file, src_line, 'quantity', raw_quantity
   FROM i_records WHERE raw_quantity IS NOT NULL AND quantity IS NULL
   UNION ALL SELECT 'order_items', src_file, src_line, 'unit_price', raw_unit_price
   FROM i_records WHERE raw_unit_price IS NOT NULL AND unit_price IS NULL"""
)
NORMALIZE_SIGNUP_DATE_SQL = query(
    "SELECT src_file, src_line, raw_signup_date AS signup_date_text, signup_date FROM c_records"
)
LOWERCASE_EMAIL_SQL = query(
    "SELECT src_file, src_line, email AS email_text, lower(email) AS email_lower FROM c_records"
)
VALIDATE_EMAIL_SQL = query(
    """SELECT r.src_file, r.src_line, r.email AS email_text, c.email
   FROM c_records r JOIN (SELECT DISTINCT src_file, src_line, email FROM c_clean) c USING (src_file, src_line)"""
)
NORMALIZE_ORDER_TS_SQL = query(
    "SELECT src_file, src_line, raw_order_ts AS order_ts_text, order_ts FROM o_records"
)
NORMALIZE_STATUS_SQL = query(
    f"SELECT src_file, src_line, status AS status_text, {STATUS_SQL} AS status FROM o_records"
)
ABSOLUTE_PRICE_SQL = query(
    "SELECT src_file, src_line, raw_unit_price AS unit_price_text, unit_price, abs(unit_price) AS abs_price FROM i_records"
)
DEDUP_CUSTOMERS_SQL = query("SELECT customer_id, email, src_file, src_line FROM ld_customers")
DEDUP_CUSTOMERS_KEEP_NULL_SQL = query(
    """SELECT customer_id, email, src_file, src_line FROM ld_customers WHERE email IS NOT NULL
   UNION ALL SELECT DISTINCT customer_id, email, src_file, src_line FROM c_clean WHERE email IS NULL"""
)
DROP_ORPHAN_ORDERS_SQL = query("SELECT DISTINCT order_id, customer_id, src_file, src_line FROM ld_orders")
DROP_ORPHAN_ITEMS_SQL = query("SELECT DISTINCT order_id, line_no, src_file, src_line FROM ld_items")

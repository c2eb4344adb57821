"""Feed rows for tests, built from plain tuples with a fixed landing time."""

from __future__ import annotations

import datetime as dt

from orderwright.schema import CUST_FEED_SCHEMA, ITEM_FEED_SCHEMA, ORDER_FEED_SCHEMA

LANDED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def cust_rows(spark, rows):
    """Customer feed rows from (customer_id, email, full_name, signup_date,
    country_code, is_active, src_file, src_line) tuples."""
    return spark.createDataFrame([(*r, LANDED) for r in rows], CUST_FEED_SCHEMA)


def order_rows(spark, rows):
    """Order feed rows from (order_id, customer_id, order_ts, status, total_amount,
    currency, src_file, src_line) tuples."""
    return spark.createDataFrame([(*r, LANDED) for r in rows], ORDER_FEED_SCHEMA)


def item_rows(spark, rows):
    """Item feed rows from (order_id, line_no, sku, quantity, unit_price, category,
    src_file, src_line) tuples."""
    return spark.createDataFrame([(*r, LANDED) for r in rows], ITEM_FEED_SCHEMA)

"""Readers for the landed feeds: Parquet landing tables and raw landing files."""

from orderwright.sources.feeds import (
    feed_path,
    read_cust_feed,
    read_feed,
    read_item_feed,
    read_order_feed,
)

__all__ = [
    "feed_path",
    "read_cust_feed",
    "read_feed",
    "read_item_feed",
    "read_order_feed",
]

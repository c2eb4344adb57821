"""The load: clean the three feeds, drop duplicate customers and orphans.

Three lazy plans, each semi-joined to the one before, so drops cascade from
customers to orders to lines:

1. customers: conform, lower-case and validate e-mails, keep the first record in
   file order per cleaned e-mail (all NULL e-mails form one group);
2. orders: conform, coerce statuses, keep orders whose customer survived 1;
3. order lines: conform, make prices absolute, keep lines whose order survived 2.

Every landed row counts, copies included. Each frame keeps its lineage columns
(``src_file``, ``src_line``, ``landed_at``) for the quality reports; ``table_columns``
selects what is stored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from orderwright.functions import absolute, clean_email, normalize_status
from orderwright.operators.conform import stage_customers, stage_order_items, stage_orders
from orderwright.operators.dedup import keep_first
from orderwright.operators.orphans import keep_referenced
from orderwright.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, RECORD_KEY, TableSpec

Stages = tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]


def clean_customers(staged: DataFrame, keep_null_emails: bool = False) -> DataFrame:
    """Staged customers with cleaned e-mails, one survivor per e-mail in file order."""
    cleaned = staged.withColumn("email", clean_email("email"))
    return keep_first(cleaned, ["email"], RECORD_KEY, keep_null_keys=keep_null_emails)


def clean_orders(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged orders with coerced statuses, only those of surviving customers.

    Orders of a customer removed as a duplicate are lost, not moved to the survivor."""
    coerced = staged.withColumn("status", normalize_status("status"))
    return keep_referenced(coerced, customers, "customer_id")


def clean_order_items(staged: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged lines with absolute prices, only those of loaded orders."""
    priced = staged.withColumn("unit_price", absolute("unit_price"))
    return keep_referenced(priced, orders, "order_id")


class Load:
    """The three cleaned frames of one load, with lineage columns.

    Frames are planned on first use, so a job that needs only the orders does not
    plan the order lines. ``stages`` type the rows of the three feeds."""

    def __init__(
        self, cust_feed: DataFrame, order_feed: DataFrame, item_feed: DataFrame | None, stages: Stages = (stage_customers, stage_orders, stage_order_items)
    ):
        self._feeds = (cust_feed, order_feed, item_feed)
        self._stages = stages

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self._stages[0](self._feeds[0]))

    @cached_property
    def coerced_orders(self) -> DataFrame:
        """Every landed order, typed and with coerced statuses, before the orphan drop.

        A query that joins orders to the loaded customers anyway (after a
        per-customer aggregation) can start from these: that join keeps exactly the
        orders of loaded customers."""
        return self._stages[1](self._feeds[1]).withColumn("status", normalize_status("status"))

    @cached_property
    def orders(self) -> DataFrame:
        return keep_referenced(self.coerced_orders, self.customers, "customer_id")

    @cached_property
    def priced_items(self) -> DataFrame:
        """Every landed line, typed and with absolute prices, before the orphan drop.

        A query that joins lines to the loaded orders anyway (inner or anti) can
        start from these: the join itself keeps exactly the lines of loaded orders,
        so the separate semi-join, and its shuffle of every line, is not needed."""
        if self._feeds[2] is None:
            raise ValueError("this load was planned without the item feed")
        return self._stages[2](self._feeds[2]).withColumn("unit_price", absolute("unit_price"))

    @cached_property
    def order_items(self) -> DataFrame:
        return keep_referenced(self.priced_items, self.orders, "order_id")

    def frame(self, table: str) -> DataFrame:
        return getattr(self, table)


def build_load(cust_feed: DataFrame, order_feed: DataFrame, item_feed: DataFrame | None = None) -> Load:
    """Plan the whole load over three landed feeds (nothing runs yet)."""
    return Load(cust_feed, order_feed, item_feed)


def table_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Only the stored columns of ``spec``, in table order and type."""
    return df.selectExpr(
        *[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.schema.fields]
    )


def customers_table(load: Load) -> DataFrame:
    return table_columns(load.customers, CUSTOMERS)


def orders_table(load: Load) -> DataFrame:
    return table_columns(load.orders, ORDERS)


def order_items_table(load: Load) -> DataFrame:
    return table_columns(load.order_items, ORDER_ITEMS)

"""The validated load: all-or-nothing writes, repeatable overwrites, append checks."""

from __future__ import annotations

import pytest
from feedrows import cust_rows, item_rows, order_rows
from orderwright.plans.loading import conversion_quarantine

# Made-up feed rows for the test.
GOOD_CUSTOMERS = [(1, "a@x.co", "A", "2024-01-01", "ZA", "true", "c/1.csv", 1),
                  (2, "b@x.co", "B", "2024-01-02", "ZA", "false", "c/1.csv", 2)]
GOOD_ORDERS = [(10, 1, "2024-03-01 10:00:00", "placed", "5.00", "ZAR", "o/1.jsonl", 1),
               (11, 2, "2024-03-02 10:00:00", "shipped", "7.50", "USD", "o/1.jsonl", 2)]
GOOD_ITEMS = [(10, 1, "S-1", "1", "5.00", "Toys", "i/1.csv", 1),
              (11, 1, "S-2", "3", "2.50", "Home", "i/1.csv", 2)]


def _feeds(spark, customers=GOOD_CUSTOMERS, orders=GOOD_ORDERS, items=GOOD_ITEMS):
    return cust_rows(spark, customers), order_rows(spark, orders), item_rows(spark, items)


def _counts(warehouse):
    return [warehouse.table(t).count() for t in ("customers", "orders", "order_items")]


def test_records_that_cannot_be_stored_keep_their_delivered_text(spark):
    # Made-up rows with values that no stored type takes.
    bad = (7, " n/a ", "A", "soon", "ZAF", "perhaps", "c/2.csv", 5)
    customers, orders, items = _feeds(spark, customers=[*GOOD_CUSTOMERS, bad, bad],
                                      items=[*GOOD_ITEMS, (10, 2, None, "2.5", " 1.00", "", "i/1.csv", 3)])
    got = {r.table_name: r for r in conversion_quarantine(customers, orders, items).collect()}
    assert sorted(got) == ["customers", "order_items"]
    assert got["customers"].failed_columns == ["signup_date", "country_code", "is_active"]
    assert got["customers"].raw_values == ["7", " n/a ", "A", "soon", "ZAF", "perhaps"]
    assert got["order_items"].failed_columns == ["quantity"]
    assert got["order_items"].raw_values == ["10", "2", None, "2.5", " 1.00", ""]

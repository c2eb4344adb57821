"""A bicycle workshop's feeds, one row per rule of the load, with results traced by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from feedrows import cust_rows, item_rows, order_rows

from orderwright.operators import views as V
from orderwright.plans.load import build_load, customers_table, order_items_table, orders_table

EARLY, LATE = "customers/2023-01-02/part.csv", "customers/2023-02-09/part.csv"
ORDERS, LINES = "orders/2023-06-30/part.jsonl", "order_items/2023-06-30/part.csv"


@pytest.fixture(scope="module")
def feeds(spark):
    # All people, addresses and orders are made up for the test.
    customers = cust_rows(spark, [
        # Lands later in file order than 70, so 70 keeps the shared address.
        (21, "Spokes@Hub.test", "Ines", "2023-02-01", "PT", "1", LATE, 1),
        (70, "spokes@hub.test", "Otto", "12/31/2022", "AT", "0", EARLY, 1),
        # No address at all: of 35 and 36 only the first in file order stays.
        (36, None, "Pia", None, "NA", "true", EARLY, 3),
        (35, "no address", "Rui", "2023-01-01T00:30:00+01:00", "FR", "true", EARLY, 2),
        (48, "chain@ring.test", "N/A", "2023/01/15", None, "false", EARLY, 4),
    ])
    orders = order_rows(spark, [
        (5, 70, "2023-06-30T23:30:00-01:00", "Shipped", "80.005", "ZAR", ORDERS, 1),
        (6, 21, "2023-06-30 10:00:00", "placed", "999.00", "ZAR", ORDERS, 2),
        (7, 48, "6/30/2023 09:15", "refunded", "12.50", "EUR", ORDERS, 3),
        (8, 404, "2023-06-30T01:00:00Z", "placed", "1.00", "ZAR", ORDERS, 4),
        (9, 48, "2023-06-30T12:00:00Z", "shipped", "7.50", "ZAR", ORDERS, 5),
    ])
    lines = item_rows(spark, [
        (5, 1, "TYRE", "4", "-20.00", "Wheels", LINES, 1),
        (6, 1, "FRAME", "1", "999.00", "Frames", LINES, 2),
        (7, 1, "BELL", "-1", "12.50", "Extras", LINES, 3),
        (9, 1, "TYRE", "1", "7.50", "Wheels", LINES, 4),
        (9, 2, "STICKER", "3", "0", "Extras", LINES, 5),
    ])
    return customers, orders, lines


@pytest.fixture(scope="module")
def tables(feeds):
    load = build_load(*feeds)
    return customers_table(load), orders_table(load), order_items_table(load)


def test_first_record_of_an_address_stays(tables):
    got = {r.customer_id: (r.email, r.signup_date) for r in tables[0].collect()}
    assert got == {
        70: ("spokes@hub.test", dt.date(2022, 12, 31)),
        35: (None, dt.date(2022, 12, 31)),  # half past midnight in a zone one hour ahead
        48: ("chain@ring.test", dt.date(2023, 1, 15)),
    }


def test_orders_of_dropped_and_unknown_customers_go(tables):
    got = {r.order_id: (r.status, r.total_amount) for r in tables[1].collect()}
    assert got == {5: ("unknown", D("80.01")), 7: ("refunded", D("12.50")), 9: ("shipped", D("7.50"))}
    assert {(r.order_id, r.line_no) for r in tables[2].collect()} == {(5, 1), (7, 1), (9, 1), (9, 2)}


def test_views(tables):
    customers, orders, lines = tables
    days = sorted((str(r.date), r.orders_count, r.total_revenue) for r in V.daily_metrics(orders).collect())
    assert days == [("2023-06-30", 2, D("20.00")), ("2023-07-01", 1, D("80.01"))]
    spend = [(r.customer_id, r.lifetime_spend) for r in V.top_customers(customers, orders).collect()]
    assert spend[:2] == [(70, D("80.01")), (48, D("20.00"))]
    skus = {r.sku: (r.total_revenue, r.units_sold) for r in V.top_skus(lines).collect()}
    assert skus["TYRE"] == (D("87.50"), 5) and skus["BELL"] == (D("-12.50"), -1)
    invalid = {(r.order_id, r.line_no) for r in V.dq_invalid_order_items(lines).collect()}
    assert invalid == {(7, 1), (9, 2)}
    assert [r.order_id for r in V.dq_invalid_order_status(orders).collect()] == [5]

"""Alerts about what does not happen, whatever the cut of the stream."""

from __future__ import annotations

import datetime as dt

import pytest

from orderwright.schema import ITEM_FEED_SCHEMA, ORDER_FEED_SCHEMA
from orderwright.streaming.load import LandingFolders
from orderwright.streaming.waiting import LandingWatch

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def after(hours: float, micros: int = 0) -> dt.datetime:
    return START + dt.timedelta(hours=hours, microseconds=micros)


# Made-up records: (order, status or SKU, landing time, line in the file).
ORDERS = [
    (1, "placed", after(0), 1), (2, "placed", after(0), 2), (2, "shipped", after(336), 3), (3, "placed", after(1), 4), (3, "placed", after(200), 5),
    (3, "processing", after(400), 6), (4, "shipped", after(400), 7), (5, "placed", after(500), 8), (6, "placed", after(736), 9), (6, "shipped", after(737), 10),
]
ITEMS = [(1, "S", after(72), 1), (2, "S", after(72, 1), 2), (None, "S", after(72, 1), 3), (None, "S", after(72, 1), 3), (4, "S", after(399), 4), (9, "S", after(737), 5)]


@pytest.mark.parametrize("cuts", [(0, 10), (0, 1, 4, 10)], ids=["one batch", "three batches"])
def test_alerts(spark, tmp_path, cuts):
    landing = LandingFolders(*(str(tmp_path / f) for f in ("cust", "orders", "items")))
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        orders = [(o, 7, None, s, None, None, "o/1", line, t) for o, s, t, line in ORDERS[a:b]]
        items = [(o, 1, s, None, None, None, "i/1", line, t) for o, s, t, line in ITEMS[a:b]]
        spark.createDataFrame(orders, ORDER_FEED_SCHEMA).coalesce(1).write.parquet(f"{landing.order_feed}/slice={n}")
        spark.createDataFrame(items, ITEM_FEED_SCHEMA).coalesce(1).write.parquet(f"{landing.item_feed}/slice={n}")
        watch = LandingWatch(spark, LandingFolders(landing.cust_feed, f"{landing.order_feed}/slice=*", f"{landing.item_feed}/slice=*"), str(tmp_path / "state"))
        watch.catch_up_incomplete()
        watch.catch_up_stuck()
    assert sorted((r.table_name, r.src_line) for r in watch.incomplete().collect()) == [
        ("order_items", 2), ("order_items", 3), ("orders", 2), ("orders", 3), ("orders", 4), ("orders", 5), ("orders", 6), ("orders", 8),
    ]
    stuck = sorted((r.order_id, r.status) for r in watch.stuck().collect())
    assert stuck == [(1, "placed"), (3, "placed"), (3, "processing")]


def test_stay_over_the_limit_by_a_microsecond(spark, tmp_path):
    """Two orders wait since the feed's start and one microsecond later; the last record lands 14
    days and a microsecond after the start. Resuming without new files repeats no alert."""
    landing = LandingFolders(*(str(tmp_path / f) for f in ("cust", "orders", "items")))
    watch = LandingWatch(spark, landing, str(tmp_path / "state"))
    records = [(1, after(0), 1), (2, after(0, 1), 2), (3, after(336, 1), 3)]
    for order, landed, line in records:
        row = (order, 7, None, "placed", None, None, "o/1", line, landed)
        spark.createDataFrame([row], ORDER_FEED_SCHEMA).write.mode("append").parquet(landing.order_feed)
        watch.catch_up_stuck()
    watch.catch_up_stuck()
    assert [(r.order_id, r.status) for r in watch.stuck().collect()] == [(1, "placed")]

"""The streaming load equals the batch load of everything landed, across restarts
and when a record that comes earlier in file order lands later."""

from __future__ import annotations
from orderwright.streaming.load import LandingFolders, StreamingLoad

# Made-up feed rows for the test. File 'b' lands first; file 'a' sorts before it
# and lands later, carrying an earlier record of dave@example.com.
CUSTOMERS_B = [
    (5, "DAVE@example.com", "Dave Later Id", "2024-01-09", "ZA", "true", "customers/b.csv", 1),
    (6, "bad-email", "Eve", "2024-01-10", "NA", "1", "customers/b.csv", 2),
    (7, "zed@example.com", "Zed", "3/5/2024", "ZA", "0", "customers/b.csv", 3),
]
CUSTOMERS_A = [
    (4, "dave@example.com", "Dave First", "2024-01-08", "ZA", "true", "customers/a.csv", 1),
    (8, None, "No Mail", "2024-01-11", "ZA", "true", "customers/a.csv", 2),
]
ORDERS_1 = [
    (101, 5, "2024-03-01T08:00:00Z", "placed", "10.00", "ZAR", "orders/1.jsonl", 1),
    (102, 4, "2024-03-01T09:00:00Z", "shipped", "20.00", "ZAR", "orders/1.jsonl", 2),
    (103, 7, "2024-03-02 10:00:00", "Shipped", "30.005", "USD", "orders/1.jsonl", 3),
]
ORDERS_2 = [
    (104, 6, "3/3/2024 11:00", "refunded", "40", "ZAR", "orders/2.jsonl", 1),
    (105, 8, "2024-03-01T23:30:00-02:00", "placed", "50.00", "ZAR", "orders/2.jsonl", 2),
]
ITEMS_1 = [
    (101, 1, "A-1", "1", "10.00", "Toys", "items/1.csv", 1),
    (102, 1, "B-2", "0", "20.00", "Home", "items/1.csv", 2),
    (103, 1, "C-3", "3", "-10.00", "Home", "items/1.csv", 3),
]
ITEMS_2 = [
    (104, 1, "D-4", "2", "0.00", "NA", "items/2.csv", 1),
    (105, 1, "E-5", "1", "50.00", "Books", "items/2.csv", 2),
]


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_tables_are_empty_before_anything_lands(spark, tmp_path):
    landing = LandingFolders(*(str(tmp_path / f) for f in ("cust", "orders", "items")))
    load = StreamingLoad(spark, landing, str(tmp_path / "state"))
    assert load.customers().count() == 0
    assert load.orders().count() == 0
    assert load.daily_metrics().count() == 0
    assert load.order_items().columns == ["order_id", "line_no", "sku", "quantity", "unit_price", "category"]

"""Questions about customers and orders: against SQL over the stored tables, and by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from compare import differences, duckdb_rows, spark_rows

from orderwright.operators.timelines import as_of_join, pairs_within, sessions
from orderwright.plans import behaviour
from orderwright.plans.load import customers_table, order_items_table, orders_table
from orderwright.plans.tolerant_load import accepted_staged, planned_tolerant_load, read_feeds


@pytest.fixture(scope="module")
def stored(spark, odd):
    """The odd copy's stored tables in DuckDB."""
    feeds = read_feeds(spark, odd)
    load = planned_tolerant_load(feeds)
    versions = accepted_staged(feeds["customers"], "customers").withColumnRenamed("landed_at", "known_since")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in {
        "customers": customers_table(load), "orders": orders_table(load), "order_items": order_items_table(load), "customer_versions": versions,
    }.items():
        rows = df.toArrow()
        con.register(f"{name}_rows", rows)
        times = [c for c, t in df.dtypes if t == "timestamp"]
        con.execute(f"CREATE TABLE {name} AS SELECT * REPLACE ({', '.join(f'{c}::TIMESTAMP AS {c}' for c in times)}) FROM {name}_rows" if times
                    else f"CREATE TABLE {name} AS SELECT * FROM {name}_rows")
    return con


@pytest.mark.parametrize(
    "job", ["orders_as_of_customer", "double_orders", "order_sessions", "revenue_subtotals", "unusual_days", "monthly_sku_ranking"]
)
def test_jobs_equal_their_sql_over_the_stored_tables(spark, odd, stored, job):
    got = spark_rows(getattr(behaviour, job)(spark, odd))
    assert differences(got, duckdb_rows(stored, getattr(behaviour, f"{job.upper()}_SQL"))) == ""


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_a_later_record_never_changes_earlier_orders(spark):
    orders = spark.createDataFrame(
        [(1, 7, at("2024-01-31 23:59:59")), (2, 7, at("2024-02-01 00:00:00")), (3, 7, at("2024-05-01 00:00:00")), (4, 8, at("2024-05-01 00:00:00")), (5, None, at("2024-05-01 00:00:00"))],
        "order_id long, customer_id int, order_ts timestamp",
    )
    versions = spark.createDataFrame(
        [(7, "old", at("2024-02-01 00:00:00"), 1), (7, "same moment", at("2024-02-01 00:00:00"), 2), (7, None, at("2024-04-30 00:00:00"), 1), (7, "later", at("2024-05-01 00:00:01"), 1)],
        "customer_id int, name string, since timestamp, line int",
    )
    got = as_of_join(orders, versions, "customer_id", "order_ts", "since", ["name"], ["line"])
    assert {r.order_id: (r.name, r.since) for r in got.collect()} == {
        1: (None, None), 2: ("same moment", at("2024-02-01 00:00:00")), 3: (None, at("2024-04-30 00:00:00")), 4: (None, None), 5: (None, None),
    }


def test_pairs_cross_spans_and_midnight(spark):
    times = ["2024-01-01 23:45:00", "2024-01-02 00:15:00", "2024-01-02 00:15:00", "2024-01-02 00:45:00.000001"]
    events = spark.createDataFrame([(i, 1, at(t)) for i, t in enumerate(times)] + [(9, 2, at(times[0]))], "id long, c int, ts timestamp")
    got = pairs_within(events, "c", "ts", "id", 1800)
    assert sorted((r.first.id, r.second.id) for r in got.collect()) == [(0, 1), (0, 2), (1, 2)]


def test_a_gap_of_24_hours_starts_a_session(spark):
    times = ["2024-01-01 12:00:00", "2024-01-02 11:59:59.999999", "2024-01-03 11:59:59.999999", "2024-01-03 23:00:00"]
    events = spark.createDataFrame([(1, at(t), 1) for t in times] + [(2, at(times[0]), 5)], "c int, ts timestamp, n int")
    got = sessions(events, "c", "ts", 24, {"total": "n"})
    assert sorted((r.c, r.session_start, r.events, r.total) for r in got.collect()) == [
        (1, at(times[0]), 2, 2), (1, at(times[2]), 2, 2), (2, at(times[0]), 1, 5),
    ]


def test_shared_emails_make_one_person(spark):
    customers = spark.createDataFrame(
        [(5, "a@x.co"), (3, "a@x.co"), (3, "b@x.co"), (9, "b@x.co"), (4, None), (6, None), (4, None)], "customer_id int, email string"
    )
    orders = spark.createDataFrame([(1, 9, Decimal("2.50")), (2, 5, Decimal("1.00")), (3, 77, Decimal("9.00"))], "order_id long, customer_id int, total_amount decimal(12,2)")
    got = sorted(map(tuple, behaviour.people(customers, orders).collect()))
    assert got == [(3, [3, 5, 9], 2, Decimal("3.50")), (4, [4], 0, Decimal("0.00")), (6, [6], 0, Decimal("0.00"))]


def test_double_orders_look_up_lines_without_planning_the_loaded_orders_again(spark, odd):
    plan = behaviour.double_orders(spark, odd)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "order_feed" in line]
    assert len(scans) <= 8

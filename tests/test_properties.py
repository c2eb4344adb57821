"""Laws the load and its reports obey, on the real feeds and the odd copy."""

from __future__ import annotations

import pytest
from compare import spark_rows
from pyspark.sql import functions as F
from orderwright.operators import views as V
from orderwright.plans import loading
from orderwright.plans.load import build_load, customers_table, order_items_table, orders_table
from orderwright.plans.loading import load_drop_report, quarantine
from orderwright.sources import read_feed


def _feeds(spark, folder, partitions=None):
    feeds = [read_feed(spark, folder, n) for n in ("cust_feed", "order_feed", "item_feed")]
    if partitions:
        feeds = [f.repartition(partitions) for f in feeds]
    return feeds


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_partitioning_does_not_change_the_load(spark, request, which):
    folder = request.getfixturevalue(which)
    one = build_load(*_feeds(spark, folder, partitions=1))
    many = build_load(*_feeds(spark, folder, partitions=13))
    for table in (customers_table, orders_table, order_items_table):
        assert spark_rows(table(one)) == spark_rows(table(many))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_every_landed_row_is_accounted_for(spark, request, which):
    folder = request.getfixturevalue(which)
    for r in load_drop_report(spark, folder).collect():
        assert r.landed == r.dropped_duplicate + r.dropped_orphan + r.loaded, r.table_name
    feeds = _feeds(spark, folder)
    dropped = quarantine(*feeds).groupBy("table_name").agg(F.sum("copies").alias("n"))
    dropped = {r.table_name: r.n for r in dropped.collect()}
    load = build_load(*feeds)
    for table, feed in zip(("customers", "orders", "order_items"), feeds):
        assert dropped.get(table, 0) + load.frame(table).count() == feed.count(), table


def test_cleaning_twice_equals_once(spark, sf0001):
    from orderwright.operators.conform import stage_customers
    from orderwright.plans.load import clean_customers

    staged = stage_customers(read_feed(spark, sf0001, "cust_feed"))
    once = clean_customers(staged)
    twice = clean_customers(once)
    assert spark_rows(once) == spark_rows(twice)


def test_quality_views_are_empty_after_a_load(spark, sf0001):
    load = loading.planned_load(spark, sf0001)
    customers, orders = customers_table(load), orders_table(load)
    assert V.dq_duplicate_customers(customers).count() == 0
    assert V.dq_orphaned_orders(orders, customers).count() == 0


def test_keep_null_emails_keeps_every_null_record(spark, sf0001):
    from orderwright.plans.staging import dedup_customers, dedup_customers_keep_null, validate_email

    nulls = validate_email(spark, sf0001).where("email IS NULL").count()
    plain = dedup_customers(spark, sf0001)
    kept = dedup_customers_keep_null(spark, sf0001)
    assert plain.where("email IS NULL").count() == (1 if nulls else 0)
    assert kept.where("email IS NULL").count() == nulls
    assert plain.where("email IS NOT NULL").count() == kept.where("email IS NOT NULL").count()

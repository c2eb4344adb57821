"""The approximate jobs stay within their stated error on the feeds."""

from __future__ import annotations

import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderwright.plans import analytics, loading
from orderwright.plans.load import orders_table


@pytest.fixture(scope="module")
def sf001() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def test_top_skus_within_one_percent(spark, sf001):
    exact = {r.sku: float(r.total_revenue) for r in analytics.sku_totals(spark, sf001).collect()}
    ranked = sorted(exact.values(), reverse=True)
    tenth = ranked[min(9, len(ranked) - 1)]
    got = {r.sku: r.total_revenue for r in analytics.approx_top_skus(spark, sf001).collect()}
    assert len(got) == min(10, len(exact))
    for sku, estimate in got.items():
        assert abs(estimate - exact[sku]) <= 0.01 * abs(exact[sku])
        assert exact[sku] >= 0.99 * tenth
    for sku, revenue in exact.items():
        if revenue > 1.01 * tenth:
            assert sku in got


def test_daily_distinct_customers_within_five_percent(spark, sf001):
    orders = orders_table(loading.planned_load(spark, sf001))
    per_day = orders.selectExpr("CAST(order_ts AS DATE) AS d", "customer_id").groupBy("d")
    exact = {r.d: r.n for r in per_day.agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in analytics.approx_daily_distinct_customers(spark, sf001).collect():
        assert abs(r.distinct_customers - exact[r.date]) <= 0.05 * exact[r.date]


def test_daily_quantiles_within_rank_error(spark, sf001):
    orders = orders_table(loading.planned_load(spark, sf001))
    values = defaultdict(list)
    for r in orders.selectExpr("CAST(order_ts AS DATE) AS d", "CAST(total_amount AS DOUBLE) AS v").collect():
        values[r.d].append(r.v)
    for r in analytics.approx_order_value_quantiles(spark, sf001).collect():
        day = sorted(values[r.date])
        n = len(day)
        assert r.orders_count == n
        slack = max(1.0, 0.01 * n)
        for estimate, q in ((r.median_amount, 0.5), (r.p90_amount, 0.9)):
            positions = [i + 1 for i, v in enumerate(day) if v == estimate]
            assert positions and min(abs(p - q * n) for p in positions) <= slack

"""Plan shape: no Python in the hot path, pruned scans, bounded top-k and
first-per-key plans."""

from __future__ import annotations

import pytest
from orderwright.plans import analytics, checks, loading, staging
from orderwright.plans.tolerant_load import latest_staged
from orderwright.sources import read_order_feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    staging.conform_customers, staging.conform_violations, staging.dedup_customers,
    loading.load_order_items, loading.load_drop_report, checks.staged_quality_checks,
    analytics.daily_metrics, analytics.top_customers, analytics.sku_daily_units,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_top_k_is_a_bounded_sort(spark, sf0001):
    for job in (analytics.top_skus, analytics.top_customers):
        assert "TakeOrderedAndProject" in plan_text(job(spark, sf0001))


def test_first_per_email_is_limited_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan_text(loading.load_customers(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(analytics.daily_metrics(spark, sf0001))
    order_scan = [line for line in text.splitlines() if "order_feed" in line and "FileScan" in line]
    assert order_scan, text
    assert "currency" not in order_scan[0] and "landed_at" not in order_scan[0]


def test_status_filter_is_pushed_to_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    from orderwright.sources import read_order_feed

    df = read_order_feed(spark, sf0001).where(F.col("status") == "placed").select("order_id")
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,placed)]" in plan_text(df)


def test_kept_order_lines_are_dealt_out_before_they_are_held(spark, sf0001):
    text = plan_text(staging.drop_orphan_items(spark, sf0001))
    assert 0 < text.index("Window") < text.index("Sort") < text.index("Exchange hashpartitioning(src_file")
    assert "HashAggregate" not in text


def test_order_line_records_are_dealt_out_before_they_are_held(spark, sf0001):
    text = plan_text(staging.conform_order_items(spark, sf0001))
    assert 0 < text.index("Window") < text.index("Sort") < text.index("Exchange hashpartitioning(src_file")
    assert "HashAggregate" not in text


def test_re_sent_orders_are_dealt_out_before_they_are_sorted(spark, sf0001):
    text = plan_text(latest_staged(read_order_feed(spark, sf0001), "orders"))
    assert 0 < text.rindex("SortAggregate") < text.index("Exchange hashpartitioning(order_id")

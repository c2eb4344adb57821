"""Report data: every view row under its section title, and the headline figures.

Both stay DataFrames; data-quality views can be as large as their inputs, so
nothing here is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.plans.feeds_sql import query
from orderwright.plans.warehouse import Warehouse, load_into, new_warehouse

# Section titles of the business report, in report order (one per view).
SECTIONS = (
    (1, "Daily Metrics", "vw_daily_metrics"),
    (2, "Top 10 Customers by Lifetime Spend", "vw_top_customers"),
    (3, "Top 10 SKUs by Revenue and Units Sold", "vw_top_skus"),
    (4, "DQ — Duplicate Customers", "vw_dq_duplicate_customers"),
    (5, "DQ — Orphaned Orders (missing customer)", "vw_dq_orphaned_orders"),
    (6, "DQ — Invalid Order Items (qty/price ≤ 0)", "vw_dq_invalid_order_items"),
    (7, "DQ — Orders with Unknown Status", "vw_dq_invalid_order_status"),
)


def report_feed_of(views: dict[str, DataFrame]) -> DataFrame:
    """One row per view row: ``section_no``, ``section``, ``row_json`` (NULL fields
    written as JSON null). A view without rows yields one row with NULL ``row_json``."""
    parts = []
    for no, title, name in SECTIONS:
        view = views[name]
        head = [F.lit(no).cast("int").alias("section_no"), F.lit(title).alias("section")]
        body = F.to_json(F.struct(*[F.col(c) for c in view.columns]), {"ignoreNullFields": "false"})
        parts.append(view.select(*head, body.alias("row_json")))
        empty = view.limit(1).agg(F.count(F.lit(1)).alias("n")).where("n = 0")
        parts.append(empty.select(*head, F.lit(None).cast("string").alias("row_json")))
    return reduce(DataFrame.unionByName, parts)


def report_summary_of(
    orders: DataFrame, items: DataFrame, views: dict[str, DataFrame]
) -> DataFrame:
    """The nine headline figures as (metric, value DOUBLE) rows.

    Shares are not rounded; a zero denominator gives NULL. Every figure is a one-row
    aggregate; the ratios are formed after a pivot of those few rows, not with a
    join."""
    def one(metric: str, df: DataFrame, agg) -> DataFrame:
        return df.agg(agg.cast("decimal(38,2)").alias("value")).select(F.lit(metric).alias("metric"), "value")

    rows = F.count(F.lit(1))
    base = [
        one("orders_count", orders, rows),
        one("total_revenue", orders, F.coalesce(F.sum("total_amount"), F.lit(0))),
        one("active_days", views["vw_daily_metrics"], rows),
        one("top2_spend", views["vw_top_customers"].orderBy(F.col("lifetime_spend").desc(), "customer_id").limit(2),
            F.sum("lifetime_spend")),
        one("top_sku_revenue", views["vw_top_skus"].orderBy(F.col("total_revenue").desc(), "sku").limit(1),
            F.sum("total_revenue")),
        one("line_revenue", items, F.sum(F.col("unit_price") * F.col("quantity"))),
        one("dq_duplicate_customers_rows", views["vw_dq_duplicate_customers"], rows),
        one("dq_orphaned_orders_rows", views["vw_dq_orphaned_orders"], rows),
        one("dq_invalid_order_items_rows", views["vw_dq_invalid_order_items"], rows),
        one("dq_invalid_order_status_rows", views["vw_dq_invalid_order_status"], rows),
    ]
    stacked = base[0]
    for part in base[1:]:
        stacked = stacked.unionByName(part)
    names = [
        "orders_count", "total_revenue", "active_days", "top2_spend", "top_sku_revenue", "line_revenue",
        "dq_duplicate_customers_rows", "dq_orphaned_orders_rows", "dq_invalid_order_items_rows",
        "dq_invalid_order_status_rows",
    ]
    wide = stacked.groupBy().pivot("metric", names).agg(F.first("value"))

    def share(part: str, whole: str):
        return F.when(
            F.col(whole) != 0, F.lit(100.0) * F.col(part).cast("double") / F.col(whole).cast("double")
        )

    figures = wide.select(
        F.col("orders_count").alias("orders_count"),
        F.col("total_revenue").alias("total_revenue"),
        F.col("active_days").alias("active_days"),
        share("top2_spend", "total_revenue").alias("top2_customer_share_pct"),
        share("top_sku_revenue", "line_revenue").alias("top_sku_share_pct"),
        *[F.col(n) for n in names[6:]],
    )
    metrics = [
        "orders_count", "total_revenue", "active_days", "top2_customer_share_pct", "top_sku_share_pct",
        "dq_duplicate_customers_rows", "dq_orphaned_orders_rows", "dq_invalid_order_items_rows",
        "dq_invalid_order_status_rows",
    ]
    as_double = figures.select(*[F.col(m).cast("double").alias(m) for m in metrics])
    return as_double.unpivot([], metrics, "metric", "value")


def _stored_views(spark: SparkSession, feed_dir: str) -> tuple[Warehouse, dict[str, DataFrame]]:
    warehouse = new_warehouse(spark)
    load_into(spark, feed_dir, warehouse)
    warehouse.create_views()
    return warehouse, {name: spark.table(name) for _no, _title, name in SECTIONS}


def report_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load ``feed_dir``, register the views over the stored tables, and gather every
    view row in report order under its section title."""
    _warehouse, views = _stored_views(spark, feed_dir)
    return report_feed_of(views)


def report_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load ``feed_dir`` and compute the report's headline figures over the stored
    tables and their views."""
    warehouse, views = _stored_views(spark, feed_dir)
    return report_summary_of(warehouse.table("orders"), warehouse.table("order_items"), views)


# Reference SQL (DuckDB) of the summary, used by the tests.

REPORT_SUMMARY_SQL = query(
    """, spend AS (SELECT customer_id, sum(total_amount) AS s FROM ld_orders GROUP BY customer_id),
   top2 AS (SELECT sum(s) AS s FROM (SELECT s FROM spend ORDER BY s DESC, customer_id LIMIT 2)),
   skus AS (SELECT sku, sum(unit_price * quantity) AS r FROM ld_items GROUP BY sku),
   top_sku AS (SELECT r FROM skus ORDER BY r DESC, sku LIMIT 1),
   totals AS (SELECT (SELECT count(*) FROM ld_orders) AS n, (SELECT coalesce(sum(total_amount), 0) FROM ld_orders) AS rev,
                     (SELECT sum(unit_price * quantity) FROM ld_items) AS line_rev)
   SELECT 'orders_count' AS metric, CAST(n AS DOUBLE) AS value FROM totals
   UNION ALL SELECT 'total_revenue', CAST(rev AS DOUBLE) FROM totals
   UNION ALL SELECT 'active_days', CAST((SELECT count(DISTINCT CAST(order_ts AS DATE)) FROM ld_orders) AS DOUBLE)
   UNION ALL SELECT 'top2_customer_share_pct',
          CASE WHEN rev <> 0 THEN 100.0 * CAST((SELECT s FROM top2) AS DOUBLE) / CAST(rev AS DOUBLE) END FROM totals
   UNION ALL SELECT 'top_sku_share_pct',
          CASE WHEN line_rev <> 0 THEN 100.0 * CAST((SELECT r FROM top_sku) AS DOUBLE) / CAST(line_rev AS DOUBLE) END
          FROM totals
   UNION ALL SELECT 'dq_duplicate_customers_rows', CAST((SELECT count(*) FROM (SELECT lower(email) FROM ld_customers
          WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS DOUBLE)
   UNION ALL SELECT 'dq_orphaned_orders_rows', CAST((SELECT count(*) FROM ld_orders
          WHERE customer_id NOT IN (SELECT customer_id FROM ld_customers)) AS DOUBLE)
   UNION ALL SELECT 'dq_invalid_order_items_rows',
          CAST((SELECT count(*) FROM ld_items WHERE quantity <= 0 OR unit_price <= 0) AS DOUBLE)
   UNION ALL SELECT 'dq_invalid_order_status_rows',
          CAST((SELECT count(*) FROM ld_orders WHERE status = 'unknown') AS DOUBLE)"""
)

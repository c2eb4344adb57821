"""Named analytical and data-quality jobs over the loaded tables, each a function of
``(spark, feed_dir)`` that plans the load and the query on top of it in one lazy plan.

Jobs that join order lines to the loaded orders start from the priced lines before
the orphan drop, and jobs that join per-customer order figures to the loaded
customers start from the orders before the orphan drop: their own join keeps exactly
the loaded rows, so the plan has one join over the large table instead of two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwright.operators import analytics as A
from orderwright.operators import approx as X
from orderwright.operators import views as V
from orderwright.plans.feeds_sql import exact_mean_sql, query
from orderwright.plans.loading import planned_load
from orderwright.plans.load import customers_table, order_items_table, orders_table, table_columns
from orderwright.schema import ORDER_ITEMS, ORDERS


def _all_orders(load) -> DataFrame:
    """Typed orders before the orphan drop, for jobs whose join with the loaded
    customers keeps exactly the loaded orders."""
    return table_columns(load.coerced_orders, ORDERS)


def daily_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per UTC day of loaded orders: count, exact revenue, exact mean order value."""
    return V.daily_metrics(orders_table(planned_load(spark, feed_dir))).orderBy("date")


def top_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten customers with the highest lifetime spend (ties by id)."""
    load = planned_load(spark, feed_dir)
    return V.top_customers(customers_table(load), _all_orders(load))


def top_skus(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten SKUs with the highest revenue, with units sold (ties by SKU)."""
    return V.top_skus(order_items_table(planned_load(spark, feed_dir)))


def sku_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue and units for every SKU text over loaded lines."""
    return V.sku_totals(order_items_table(planned_load(spark, feed_dir)))


def dq_invalid_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loaded lines with a non-positive quantity or unit price, and why."""
    return V.dq_invalid_order_items(order_items_table(planned_load(spark, feed_dir)))


def dq_invalid_order_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loaded orders whose status was coerced to 'unknown'."""
    return V.dq_invalid_order_status(orders_table(planned_load(spark, feed_dir)))


def daily_status_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per UTC day and status: count and revenue of loaded orders."""
    return A.daily_status_metrics(orders_table(planned_load(spark, feed_dir)))


def daily_currency_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per UTC day and currency: count and revenue of loaded orders, unconverted."""
    return A.daily_currency_revenue(orders_table(planned_load(spark, feed_dir)))


def monthly_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per UTC month: orders, revenue, distinct customers, mean order value."""
    return A.monthly_metrics(orders_table(planned_load(spark, feed_dir)))


def customer_order_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per loaded customer: orders, spend, first and last order (customers without
    orders included)."""
    load = planned_load(spark, feed_dir)
    return A.customer_order_summary(customers_table(load), _all_orders(load))


def category_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per product category: lines, units and revenue of loaded lines."""
    return A.category_revenue(order_items_table(planned_load(spark, feed_dir)))


def country_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per customer country: customers with orders, orders and revenue."""
    load = planned_load(spark, feed_dir)
    return A.country_revenue(customers_table(load), _all_orders(load))


def signup_cohort_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue by customer signup month and order month."""
    load = planned_load(spark, feed_dir)
    return A.signup_cohort_revenue(customers_table(load), _all_orders(load))


def sku_daily_units(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per UTC order day and SKU: lines, units and revenue."""
    load = planned_load(spark, feed_dir)
    return A.sku_daily_units(table_columns(load.priced_items, ORDER_ITEMS), orders_table(load))


def skus_bought_together(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many loaded orders hold both of two SKUs, to plan bundles and recommendations."""
    return A.skus_bought_together(order_items_table(planned_load(spark, feed_dir)))


def order_line_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loaded orders whose stated total differs from the sum of their loaded lines."""
    load = planned_load(spark, feed_dir)
    return A.order_line_reconciliation(orders_table(load), table_columns(load.priced_items, ORDER_ITEMS))


def orders_without_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loaded orders that have no loaded line."""
    load = planned_load(spark, feed_dir)
    return A.orders_without_items(orders_table(load), load.priced_items)


def late_order_arrivals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per UTC order day: how late loaded orders landed after they were placed."""
    return A.late_order_arrivals(planned_load(spark, feed_dir).orders)


def approx_top_skus(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated ten highest-revenue SKUs (revenue within 1%)."""
    return X.approx_top_skus(order_items_table(planned_load(spark, feed_dir)))


def approx_daily_distinct_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per UTC day: orders and an estimate of distinct customers (within 5%)."""
    return X.approx_daily_distinct_customers(orders_table(planned_load(spark, feed_dir)))


def approx_order_value_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per UTC day: orders and estimated median and 90th percentile of totals."""
    return X.approx_order_value_quantiles(orders_table(planned_load(spark, feed_dir)))


# Reference SQL (DuckDB) of the jobs above, used by the tests.

_DAY = "CAST(order_ts AS DATE)"
_LINE = "unit_price * quantity"

DAILY_METRICS_SQL = query(
    f"""SELECT {_DAY} AS date, count(*) AS orders_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
          {exact_mean_sql('sum(total_amount)', 'count(*)')} AS average_order_value
   FROM ld_orders GROUP BY {_DAY} ORDER BY date"""
)
TOP_CUSTOMERS_SQL = query(
    """SELECT c.customer_id, c.email, c.full_name, CAST(s.spend AS DECIMAL(22,2)) AS lifetime_spend
   FROM (SELECT customer_id, sum(total_amount) AS spend FROM ld_orders GROUP BY customer_id) s
   JOIN ld_customers c USING (customer_id)
   ORDER BY s.spend DESC, c.customer_id LIMIT 10"""
)
SKU_TOTALS_SQL = query(
    f"""SELECT sku, CAST(sum({_LINE}) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
   FROM ld_items GROUP BY sku"""
)
TOP_SKUS_SQL = query(
    f"""SELECT sku, CAST(sum({_LINE}) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
   FROM ld_items GROUP BY sku ORDER BY total_revenue DESC, sku LIMIT 10"""
)
DQ_INVALID_ORDER_ITEMS_SQL = query(
    """SELECT order_id, line_no, sku, quantity, unit_price,
          CASE WHEN quantity <= 0 AND unit_price <= 0 THEN 'invalid quantity and unit_price'
               WHEN quantity <= 0 THEN 'invalid quantity'
               WHEN unit_price <= 0 THEN 'invalid unit_price' END AS reason
   FROM ld_items WHERE quantity <= 0 OR unit_price <= 0"""
)
DQ_INVALID_ORDER_STATUS_SQL = query(
    "SELECT order_id, customer_id, order_ts, status FROM ld_orders WHERE status = 'unknown'"
)
DAILY_STATUS_METRICS_SQL = query(
    f"""SELECT {_DAY} AS date, status, count(*) AS orders_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
   FROM ld_orders GROUP BY {_DAY}, status"""
)
DAILY_CURRENCY_REVENUE_SQL = query(
    f"""SELECT {_DAY} AS date, currency, count(*) AS orders_count,
          CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
   FROM ld_orders GROUP BY {_DAY}, currency"""
)
MONTHLY_METRICS_SQL = query(
    f"""SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, count(*) AS orders_count,
          CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
          count(DISTINCT customer_id) AS distinct_customers,
          {exact_mean_sql('sum(total_amount)', 'count(*)')} AS average_order_value
   FROM ld_orders GROUP BY 1"""
)
CUSTOMER_ORDER_SUMMARY_SQL = query(
    """SELECT c.customer_id, count(o.order_id) AS orders_count,
          CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(22,2)) AS lifetime_spend,
          min(o.order_ts) AS first_order_ts, max(o.order_ts) AS last_order_ts
   FROM ld_customers c LEFT JOIN ld_orders o USING (customer_id) GROUP BY c.customer_id"""
)
CATEGORY_REVENUE_SQL = query(
    f"""SELECT category, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
          CAST(sum({_LINE}) AS DECIMAL(38,2)) AS revenue
   FROM ld_items GROUP BY category"""
)
COUNTRY_REVENUE_SQL = query(
    """SELECT c.country_code, count(DISTINCT c.customer_id) AS customers, count(*) AS orders_count,
          CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_revenue
   FROM ld_orders o JOIN ld_customers c USING (customer_id) GROUP BY c.country_code"""
)
SIGNUP_COHORT_REVENUE_SQL = query(
    """SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS signup_month,
          CAST(date_trunc('month', o.order_ts) AS DATE) AS order_month,
          count(DISTINCT c.customer_id) AS customers, count(*) AS orders_count,
          CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_revenue
   FROM ld_orders o JOIN ld_customers c USING (customer_id) GROUP BY 1, 2"""
)
SKU_DAILY_UNITS_SQL = query(
    """SELECT CAST(o.order_ts AS DATE) AS date, i.sku, count(*) AS lines, CAST(sum(i.quantity) AS BIGINT) AS units,
          CAST(sum(i.unit_price * i.quantity) AS DECIMAL(38,2)) AS revenue
   FROM ld_items i JOIN ld_orders o USING (order_id) GROUP BY 1, 2"""
)
ORDER_LINE_RECONCILIATION_SQL = query(
    """SELECT o.order_id, o.total_amount, CAST(l.line_total AS DECIMAL(38,2)) AS line_total,
          CAST(o.total_amount - l.line_total AS DECIMAL(38,2)) AS difference
   FROM ld_orders o
   JOIN (SELECT order_id, sum(unit_price * quantity) AS line_total FROM ld_items GROUP BY order_id) l USING (order_id)
   WHERE o.total_amount <> l.line_total"""
)
ORDERS_WITHOUT_ITEMS_SQL = query(
    """SELECT order_id, customer_id, order_ts, status, total_amount FROM ld_orders
   WHERE order_id NOT IN (SELECT order_id FROM ld_items)"""
)
LATE_ORDER_ARRIVALS_SQL = query(
    f"""SELECT date, orders_count, late_orders,
          CASE WHEN d >= 0 THEN d // 1000000 ELSE -((-d) // 1000000) END AS max_delay_seconds
   FROM (SELECT {_DAY} AS date, count(*) AS orders_count,
                count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(order_ts) > 86400000000) AS late_orders,
                max(epoch_us(landed_at) - epoch_us(order_ts)) AS d
         FROM ld_orders GROUP BY {_DAY})"""
)


def line_arrival_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per UTC order day: loaded lines, lines that landed before their order, and the
    largest landing gaps between a line and its order in either direction."""
    load = planned_load(spark, feed_dir)
    return A.line_arrival_gaps(load.orders, load.priced_items)


LINE_ARRIVAL_GAPS_SQL = query(
    """SELECT date, lines, lines_before_order,
          late // 1000000 AS max_line_after_seconds,
          early // 1000000 AS max_line_before_seconds
   FROM (SELECT CAST(o.order_ts AS DATE) AS date, count(*) AS lines,
                count(*) FILTER (WHERE epoch_us(i.landed_at) < epoch_us(o.landed_at)) AS lines_before_order,
                max(epoch_us(i.landed_at) - epoch_us(o.landed_at)) FILTER (WHERE i.landed_at >= o.landed_at) AS late,
                max(epoch_us(o.landed_at) - epoch_us(i.landed_at)) FILTER (WHERE i.landed_at < o.landed_at) AS early
         FROM ld_items i JOIN ld_orders o USING (order_id) GROUP BY 1)"""
)

SKUS_BOUGHT_TOGETHER_SQL = query(
    """, bought AS (SELECT DISTINCT order_id, sku FROM ld_items WHERE sku IS NOT NULL),
   n AS (SELECT sku, count(*) AS orders FROM bought GROUP BY sku)
   SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together,
          any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b
   FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.sku < b.sku
        JOIN n na ON na.sku = a.sku JOIN n nb ON nb.sku = b.sku GROUP BY a.sku, b.sku"""
)

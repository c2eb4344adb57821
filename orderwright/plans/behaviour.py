"""Questions about customers and their orders over the tolerant load's rows: bad records are
left out, re-sent ones merged. Each function of ``(spark, feed_dir)`` is a job; the function
beside it does the same over any tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwright.functions import clean_email, utc_date, utc_month
from orderwright.operators.components import connected_components
from orderwright.operators.timelines import as_of_join, pairs_within, sessions
from orderwright.operators.views import LINE_MONEY_SUM, MONEY_SUM, line_revenue
from orderwright.plans.load import customers_table, order_items_table, orders_table, table_columns
from orderwright.plans.tolerant_load import accepted_staged, planned_tolerant_load, read_feeds
from orderwright.schema import ORDER_ITEMS, RECORD_KEY


def orders_as_of_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each order with its customer's name, country and flag as known when it was placed, so
    that later changes don't rewrite past figures."""
    feeds = read_feeds(spark, feed_dir)
    orders = orders_table(planned_tolerant_load(feeds)).select("order_id", "customer_id", "order_ts", "total_amount")
    versions = accepted_staged(feeds["customers"], "customers").withColumnRenamed("landed_at", "known_since")
    return as_of_join(
        orders, versions, "customer_id", "order_ts", "known_since", ("full_name", "country_code", "is_active"), tie_order=RECORD_KEY
    )


def likely_double_orders(orders: DataFrame, items: DataFrame, minutes: int = 30) -> DataFrame:
    """Every two orders that a customer placed at most ``minutes`` apart, with the time between,
    whether their totals are equal, and the number of SKUs in both."""
    columns = orders.select("order_id", "customer_id", "order_ts", "total_amount")
    pairs = pairs_within(columns, "customer_id", "order_ts", "order_id", minutes * 60).select(
        F.col("first.order_id").alias("first_order_id"),
        F.col("second.order_id").alias("second_order_id"),
        F.col("first.customer_id").alias("customer_id"),
        F.floor((F.unix_micros("second.order_ts") - F.unix_micros("first.order_ts")) / 1_000_000).cast("bigint").alias("seconds_between"),
        (F.col("first.total_amount") == F.col("second.total_amount")).alias("same_amount"),
    )
    # The pairs' orders are few; their lines are found before SKUs are made distinct.
    involved = pairs.select(F.explode(F.array("first_order_id", "second_order_id")).alias("order_id")).distinct()
    skus = items.select("order_id", "sku").join(involved, "order_id", "left_semi").distinct()
    shared = (
        pairs.join(skus.withColumnRenamed("order_id", "first_order_id"), "first_order_id")
        .join(skus.withColumnRenamed("order_id", "second_order_id"), ["second_order_id", "sku"])
        .groupBy("first_order_id", "second_order_id")
        .agg(F.count(F.lit(1)).alias("shared_skus"))
    )
    both = pairs.join(shared, ["first_order_id", "second_order_id"], "left")
    return both.select(*pairs.columns, F.coalesce("shared_skus", F.lit(0)).cast("bigint").alias("shared_skus"))


def double_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders that a customer placed within half an hour of each other, to check before shipping."""
    load = planned_tolerant_load(read_feeds(spark, feed_dir))
    # Only lines of the orders found are looked up, so lines without a loaded order need no join of their own.
    return likely_double_orders(orders_table(load), table_columns(load.priced_items, ORDER_ITEMS))


def order_sessions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each customer's orders grouped while less than 24 hours pass between them: those could
    have shipped together."""
    orders = orders_table(planned_tolerant_load(read_feeds(spark, feed_dir)))
    found = sessions(orders, "customer_id", "order_ts", 24, {"total_revenue": "total_amount"})
    return found.select(
        "customer_id",
        "session_start",
        F.col("last_event").alias("last_order"),
        F.col("events").alias("orders_count"),
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
    )


def subtotals(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, units and revenue by month, country and category, with subtotals by month and
    country, by month, and in all; ``level`` is the number of columns broken down by.

    Lines are first added up per order and category, then per order. An order has one month and
    one country, so counting orders takes plain sums, no distinct."""
    per_category = items.groupBy("order_id", "category").agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    placed = orders.select("order_id", "customer_id", utc_month("order_ts").alias("month"))
    placed = placed.join(customers.select("customer_id", "country_code"), "customer_id").drop("customer_id")
    lines = per_category.join(placed, "order_id")
    per_order = lines.groupBy("order_id", "month", "country_code").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    figures = [
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(LINE_MONEY_SUM).alias("revenue"),
    ]
    full = lines.groupBy("month", "country_code", "category").agg(*figures).withColumn("level", F.lit(3))
    # grouping_id has a bit for each column that a subtotal leaves out: 0, 1 and 3.
    level = F.when(F.grouping_id() == 0, 2).when(F.grouping_id() == 1, 1).otherwise(0)
    upper = per_order.rollup("month", "country_code").agg(*figures, level.alias("level")).withColumn("category", F.lit(None).cast("string"))
    return full.unionByName(upper).select("level", "month", "country_code", "category", "orders_count", "units", "revenue")


def revenue_subtotals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Revenue by month, customer country and product category, with all subtotals."""
    load = planned_tolerant_load(read_feeds(spark, feed_dir))
    return subtotals(customers_table(load), orders_table(load), order_items_table(load))


def compared_days(orders: DataFrame) -> DataFrame:
    """Every UTC day from the first order's to the last one's, with its orders against the median
    of the same weekday in the four weeks before."""
    per_day = orders.groupBy(utc_date("order_ts").alias("date")).agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue"))
    span = per_day.agg(F.min("date").alias("a"), F.max("date").alias("b")).where("a IS NOT NULL")
    days = span.select(F.explode(F.sequence("a", "b")).alias("date")).join(per_day, "date", "left")
    days = days.select(
        "date",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("orders_count"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
    )
    # One row per calendar day: a few thousand at any size of the data.
    by_date = Window.orderBy("date")
    weeks = F.array(*(F.lag("orders_count", 7 * i).over(by_date) for i in (1, 2, 3, 4)))
    middle = F.sort_array("weeks")
    usual = F.when(F.forall("weeks", lambda n: n.isNotNull()), (middle[1] + middle[2]) / 2.0)
    verdict = (
        F.when(F.col("usual_orders").isNull(), None)
        .when(F.col("orders_count") < F.col("usual_orders") / 2, "low")
        .when(F.col("orders_count") > F.col("usual_orders") * 2, "high")
        .otherwise("usual")
    )
    return days.withColumn("weeks", weeks).withColumn("usual_orders", usual.cast("double")).drop("weeks").withColumn("verdict", verdict)


def unusual_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Days with far fewer or more orders than usual: a weak day, or a delivery that failed."""
    return compared_days(orders_table(planned_tolerant_load(read_feeds(spark, feed_dir))))


def ranked_skus(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each UTC month's SKUs by revenue, with rank, running revenue and its share of the month.

    Lines are added up before the ranking, which sees one row per month and SKU."""
    months = orders.select("order_id", utc_month("order_ts").alias("month"))
    sums = items.join(months, "order_id").groupBy("month", "sku").agg(F.sum(line_revenue()).cast(LINE_MONEY_SUM).alias("revenue"))
    ranked = Window.partitionBy("month").orderBy(F.col("revenue").desc(), "sku")
    so_far = ranked.rowsBetween(Window.unboundedPreceding, 0)
    whole = F.sum("revenue").over(Window.partitionBy("month")).cast("double")
    return sums.select(
        "month",
        "sku",
        "revenue",
        F.row_number().over(ranked).cast("bigint").alias("sku_rank"),
        F.sum("revenue").over(so_far).cast(LINE_MONEY_SUM).alias("running_revenue"),
        whole.alias("whole"),
    ).select("month", "sku", "revenue", "sku_rank", "running_revenue", F.expr("running_revenue / nullif(whole, 0)").cast("double").alias("running_share"))


def monthly_sku_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which few products carry each month's revenue."""
    load = planned_tolerant_load(read_feeds(spark, feed_dir))
    return ranked_skus(orders_table(load), order_items_table(load))


def people(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer ids that share an e-mail, directly or through other ids, as one person with all
    their orders.

    ``customers`` are all (customer_id, email) ever delivered, ``orders`` one row per order. Each
    e-mail links its ids to the smallest of them, so a widely shared one needs no pairs."""
    known = customers.select("customer_id", "email").distinct()
    least = known.where("email IS NOT NULL").groupBy("email").agg(F.min("customer_id").alias("a"))
    links = known.join(least, "email").select(F.col("a").cast("bigint").alias("a"), F.col("customer_id").cast("bigint").alias("b"))
    component = connected_components(links).select(F.col("node").cast("int").alias("customer_id"), F.col("component").cast("int"))
    spend = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("spend"))
    ids = known.select("customer_id").distinct().join(component, "customer_id", "left").join(spend, "customer_id", "left")
    return (
        ids.groupBy(F.coalesce("component", "customer_id").alias("person_id"))
        .agg(
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orders_count"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("lifetime_spend"),
        )
    )


def unify_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers by person instead of by id, with the orders that a load loses along with
    duplicate customers."""
    feeds = read_feeds(spark, feed_dir)
    customers = accepted_staged(feeds["customers"], "customers").withColumn("email", clean_email("email"))
    orders = accepted_staged(feeds["orders"], "orders")
    last = orders.groupBy("order_id").agg(F.max_by(F.struct("customer_id", "total_amount"), F.struct(*RECORD_KEY)).alias("last"))
    return people(customers, last.select("order_id", "last.*"))


# Reference SQL (DuckDB) over the stored tables ``customers``, ``orders`` and ``order_items``,
# and ``customer_versions`` (every accepted customer record), used by the tests.

ORDERS_AS_OF_CUSTOMER_SQL = """
SELECT o.order_id, o.customer_id, o.order_ts, o.total_amount, v.full_name, v.country_code, v.is_active, v.known_since
FROM orders o LEFT JOIN customer_versions v ON v.customer_id = o.customer_id AND v.known_since <= o.order_ts
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.known_since DESC NULLS LAST, v.src_file DESC, v.src_line DESC) = 1"""

DOUBLE_ORDERS_SQL = """
SELECT a.order_id AS first_order_id, b.order_id AS second_order_id, a.customer_id,
       (epoch_us(b.order_ts) - epoch_us(a.order_ts)) // 1000000 AS seconds_between, a.total_amount = b.total_amount AS same_amount,
       (SELECT count(DISTINCT x.sku) FROM order_items x JOIN order_items y USING (sku)
        WHERE x.order_id = a.order_id AND y.order_id = b.order_id) AS shared_skus
FROM orders a JOIN orders b ON a.customer_id = b.customer_id
WHERE b.order_ts <= a.order_ts + INTERVAL 30 MINUTE
  AND (b.order_ts > a.order_ts OR (b.order_ts = a.order_ts AND b.order_id > a.order_id))"""

ORDER_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, order_ts - lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS gap FROM orders),
numbered AS (
  SELECT *, sum(CASE WHEN gap < INTERVAL 24 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY customer_id ORDER BY order_ts) AS session FROM gaps)
SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS last_order, count(*) AS orders_count, sum(total_amount) AS total_revenue
FROM numbered GROUP BY customer_id, session"""

REVENUE_SUBTOTALS_SQL = """
WITH lines AS (
  SELECT CAST(date_trunc('month', o.order_ts) AS DATE) AS month, c.country_code, i.category, i.order_id, i.quantity, i.unit_price * i.quantity AS r
  FROM order_items i JOIN orders o USING (order_id) JOIN customers c USING (customer_id))
SELECT CASE grouping(month, country_code, category) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS level,
       month, country_code, category, count(DISTINCT order_id) AS orders_count, sum(quantity) AS units, sum(r) AS revenue
FROM lines GROUP BY ROLLUP (month, country_code, category)"""

UNUSUAL_DAYS_SQL = """
WITH bounds AS (SELECT min(CAST(order_ts AS DATE)) AS a, max(CAST(order_ts AS DATE)) AS b FROM orders),
days AS (SELECT CAST(d AS DATE) AS date FROM bounds, generate_series(a, b, INTERVAL 1 DAY) t(d)),
counted AS (
  SELECT date, count(order_id) AS n, coalesce(sum(total_amount), 0) AS revenue FROM days LEFT JOIN orders ON CAST(order_ts AS DATE) = date GROUP BY date),
usual AS (
  SELECT c.date, c.n, c.revenue, CASE WHEN count(p.n) = 4 THEN median(p.n) END AS usual FROM counted c
  LEFT JOIN counted p ON c.date - p.date IN (7, 14, 21, 28) GROUP BY ALL)
SELECT date, n AS orders_count, revenue AS total_revenue, usual AS usual_orders,
       CASE WHEN usual IS NULL THEN NULL WHEN n < usual / 2 THEN 'low' WHEN n > usual * 2 THEN 'high' ELSE 'usual' END AS verdict
FROM usual"""

MONTHLY_SKU_RANKING_SQL = """
WITH sums AS (
  SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, sku, sum(unit_price * quantity) AS revenue
  FROM order_items JOIN orders USING (order_id) GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER w AS sku_rank, sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS running, sum(revenue) OVER (PARTITION BY month) AS whole
  FROM sums WINDOW w AS (PARTITION BY month ORDER BY revenue DESC, sku))
SELECT month, sku, revenue, sku_rank, running AS running_revenue, CAST(running AS DOUBLE) / nullif(CAST(whole AS DOUBLE), 0) AS running_share FROM ranked"""

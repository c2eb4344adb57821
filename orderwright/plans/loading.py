"""Named jobs for the load itself and its accounting of dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.functions import clean_email
from orderwright.operators.conform import (
    any_violation_sql,
    failed_columns_sql,
    stage_customers,
    stage_order_items,
    stage_orders,
)
from orderwright.operators.dedup import distinct_records
from orderwright.operators.orphans import keep_referenced
from orderwright.plans.feeds_sql import query
from orderwright.plans.load import (
    Load,
    build_load,
    customers_table,
    order_items_table,
    orders_table,
)
from orderwright.schema import LANDING_COLUMNS, RECORD_KEY
from orderwright.session import scratch_path
from orderwright.sources import read_cust_feed, read_item_feed, read_order_feed


def planned_load(spark: SparkSession, feed_dir: str) -> Load:
    """The load planned over the feed tables in ``feed_dir``."""
    return build_load(
        read_cust_feed(spark, feed_dir), read_order_feed(spark, feed_dir), read_item_feed(spark, feed_dir)
    )


def load_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The customers table: typed, e-mails validated and lower-cased, one customer per
    e-mail (first in file order)."""
    return customers_table(planned_load(spark, feed_dir))


def load_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The orders table: UTC timestamps, coerced statuses, exact amounts, only orders
    of surviving customers."""
    return orders_table(planned_load(spark, feed_dir))


def load_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The order_items table: typed quantities, absolute prices, only lines of loaded
    orders."""
    return order_items_table(planned_load(spark, feed_dir))


def surviving_keys(load: Load) -> tuple[DataFrame, DataFrame]:
    """The loaded customers (id and record) and the loaded orders' ids, each written once
    to the shared folder, so that no later step deduplicates or joins the feeds again."""

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(df.sparkSession, purpose)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    customers = stored(load.customers.select("customer_id", *RECORD_KEY), "surviving-customers")
    orders = keep_referenced(load.coerced_orders, customers, "customer_id").select("order_id")
    return customers, stored(orders, "surviving-orders")


def load_drop_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per table: landed rows, rows dropped as duplicate customers, rows dropped as
    orphans, and rows loaded; landed = dropped_duplicate + dropped_orphan + loaded."""
    cust = read_cust_feed(spark, feed_dir)
    orders = read_order_feed(spark, feed_dir)
    items = read_item_feed(spark, feed_dir)
    load = build_load(cust, orders, items)
    kept_customers, kept_orders = surviving_keys(load)
    kept_items = keep_referenced(load.priced_items, kept_orders, "order_id")

    def counts(name: str, landed: DataFrame, loaded: DataFrame, orphan_step: bool) -> DataFrame:
        a = landed.agg(F.count(F.lit(1)).alias("landed")).withColumn("loaded", F.lit(0).cast("bigint"))
        b = loaded.agg(F.count(F.lit(1)).alias("loaded")).withColumn("landed", F.lit(0).cast("bigint"))
        both = a.unionByName(b).agg(F.sum("landed").alias("landed"), F.sum("loaded").alias("loaded"))
        dropped = F.col("landed") - F.col("loaded")
        zero = F.lit(0).cast("bigint")
        return both.select(
            F.lit(name).alias("table_name"),
            F.col("landed").cast("bigint").alias("landed"),
            (zero if orphan_step else dropped).cast("bigint").alias("dropped_duplicate"),
            (dropped if orphan_step else zero).cast("bigint").alias("dropped_orphan"),
            F.col("loaded").cast("bigint").alias("loaded"),
        )

    return (
        counts("customers", cust, kept_customers, orphan_step=False)
        .unionByName(counts("orders", orders, kept_orders, orphan_step=True))
        .unionByName(counts("order_items", items, kept_items, orphan_step=True))
    )


def quarantine(cust: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every landed record that loses at least one row in the load, with the reason
    and the number of its dropped rows (``copies``).

    customers: 'duplicate_email' (a row of the same cleaned e-mail, NULL included,
    comes first, or this is a further copy of the kept record). orders:
    'no_customer_id', 'unknown_customer' (id on no customer row) or
    'customer_dropped' (id only on customers removed by deduplication). order lines:
    'no_order_id', 'unknown_order' (id on no order row) or 'order_dropped'."""
    loaded_customers, loaded_orders = surviving_keys(build_load(cust, orders, items))
    staged_c = stage_customers(cust)
    staged_o = stage_orders(orders)
    staged_i = stage_order_items(items)

    # Customers: rows per record minus the one kept row (if this record is kept).
    kept_c = loaded_customers.select(*RECORD_KEY).withColumn("kept", F.lit(1))
    per_record_c = staged_c.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("rows"))
    dropped_c = (
        per_record_c.join(kept_c, list(RECORD_KEY), "left")
        .select(*RECORD_KEY, (F.col("rows") - F.coalesce(F.col("kept"), F.lit(0))).alias("copies"))
        .where(F.col("copies") > 0)
        .select(F.lit("customers").alias("table_name"), *RECORD_KEY,
                F.lit("duplicate_email").alias("reason"), F.col("copies").cast("bigint").alias("copies"))
    )

    # Orders: all rows of a record share one customer id, so they are kept or
    # dropped together.
    known_customers = staged_c.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    kept_customers = loaded_customers.select("customer_id").distinct()
    dropped_o = _orphans(
        staged_o, "customer_id", kept_customers, known_customers,
        ("no_customer_id", "unknown_customer", "customer_dropped"), "orders",
    )
    known_orders = staged_o.select("order_id").distinct()
    kept_orders = loaded_orders.distinct()
    dropped_i = _orphans(
        staged_i, "order_id", kept_orders, known_orders,
        ("no_order_id", "unknown_order", "order_dropped"), "order_items",
    )
    return dropped_c.unionByName(dropped_o).unionByName(dropped_i)


def _orphans(staged: DataFrame, ref: str, kept: DataFrame, known: DataFrame,
             reasons: tuple[str, str, str], table: str) -> DataFrame:
    no_ref, unknown, dropped = reasons
    per_record = staged.groupBy(*RECORD_KEY, ref).agg(F.count(F.lit(1)).alias("copies"))
    # Records without a reference skip both joins (they would all share one key).
    keyed = per_record.where(F.col(ref).isNotNull())
    not_kept = keyed.join(kept, ref, "left_anti")
    flagged = not_kept.join(known.withColumn("_known", F.lit(True)), ref, "left").unionByName(
        per_record.where(F.col(ref).isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    )
    return flagged.select(
        F.lit(table).alias("table_name"),
        *RECORD_KEY,
        F.when(F.col(ref).isNull(), F.lit(no_ref))
        .when(F.col("_known").isNull(), F.lit(unknown))
        .otherwise(F.lit(dropped))
        .alias("reason"),
        F.col("copies").cast("bigint").alias("copies"),
    )


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write the quarantine table (overwriting ``path``) and return it as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def dropped_rows_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write every landed record the load drops, with its reason, to a quarantine
    table under the shared folder, and return the stored table."""
    table = quarantine(
        read_cust_feed(spark, feed_dir), read_order_feed(spark, feed_dir), read_item_feed(spark, feed_dir)
    )
    return write_quarantine(table, scratch_path(spark, "quarantine"))


def conversion_quarantine(cust: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every landed record with a value that cannot be stored: the names of those columns
    and all its values as delivered, so the record can be repaired and sent again."""

    def failed(table: str, feed: DataFrame, stage) -> DataFrame:
        delivered = ", ".join(f"CAST(`{c}` AS STRING)" for c in feed.columns if c not in LANDING_COLUMNS)
        staged = stage(feed, keep=[f"array({delivered}) AS raw_values"]).where(any_violation_sql(table))
        names = f"{failed_columns_sql(table)} AS failed_columns"
        return staged.selectExpr(f"'{table}' AS table_name", *RECORD_KEY, names, "raw_values").distinct()

    return (
        failed("customers", cust, stage_customers)
        .unionByName(failed("orders", orders, stage_orders))
        .unionByName(failed("order_items", items, stage_order_items))
    )


def quarantine_conversion_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write every landed record with a value that cannot be stored to a quarantine table
    under the shared folder, and return the stored table."""
    table = conversion_quarantine(
        read_cust_feed(spark, feed_dir), read_order_feed(spark, feed_dir), read_item_feed(spark, feed_dir)
    )
    return write_quarantine(table, scratch_path(spark, "conversion-quarantine"))


def duplicate_customer_map(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer ids lost to e-mail deduplication, mapped to the id kept for the same
    e-mail, with the number of distinct orders each lost id takes with it."""
    cust = read_cust_feed(spark, feed_dir)
    load = build_load(cust, read_order_feed(spark, feed_dir), read_item_feed(spark, feed_dir))
    staged = stage_customers(cust).select("customer_id", clean_email("email").alias("email"))
    kept = load.customers.select(F.col("customer_id").alias("kept_customer_id"), "email")
    kept_ids = load.customers.select("customer_id")
    lost = (
        staged.where("email IS NOT NULL AND customer_id IS NOT NULL")  # an id too large to store is no id
        .join(kept_ids, "customer_id", "left_anti")
        .select(F.col("customer_id").alias("dropped_customer_id"), "email")
        .distinct()
    )
    # Two ids can share several e-mails; the smallest one stands for the pair.
    mapped = lost.join(kept, "email").groupBy("dropped_customer_id", "kept_customer_id").agg(F.min("email").alias("email"))
    order_ids = (
        stage_orders(read_order_feed(spark, feed_dir))
        .select(F.col("customer_id").alias("dropped_customer_id"), "order_id")
        .distinct()
        .groupBy("dropped_customer_id")
        .agg(F.count(F.lit(1)).alias("lost_orders"))
    )
    return mapped.join(order_ids, "dropped_customer_id", "left").select(
        "dropped_customer_id", "kept_customer_id", "email",
        F.coalesce(F.col("lost_orders"), F.lit(0)).cast("bigint").alias("lost_orders"),
    )


__all__ = [
    "distinct_records",
    "dropped_rows_quarantine",
    "duplicate_customer_map",
    "load_customers",
    "load_drop_report",
    "load_order_items",
    "load_orders",
    "planned_load",
    "quarantine",
    "quarantine_conversion_rows",
]


# Reference SQL (DuckDB) of the jobs above, used by the tests.

LOAD_CUSTOMERS_SQL = query(
    "SELECT customer_id, email, full_name, signup_date, country_code, is_active FROM ld_customers"
)
LOAD_ORDERS_SQL = query(
    "SELECT order_id, customer_id, order_ts, status, total_amount, currency FROM ld_orders"
)
LOAD_ORDER_ITEMS_SQL = query(
    "SELECT order_id, line_no, sku, quantity, unit_price, category FROM ld_items"
)
LOAD_DROP_REPORT_SQL = query(
    """SELECT 'customers' AS table_name, (SELECT count(*) FROM cust_feed) AS landed,
          (SELECT count(*) FROM cust_feed) - (SELECT count(*) FROM ld_customers) AS dropped_duplicate,
          0 AS dropped_orphan, (SELECT count(*) FROM ld_customers) AS loaded
   UNION ALL SELECT 'orders', (SELECT count(*) FROM order_feed), 0,
          (SELECT count(*) FROM order_feed) - (SELECT count(*) FROM ld_orders), (SELECT count(*) FROM ld_orders)
   UNION ALL SELECT 'order_items', (SELECT count(*) FROM item_feed), 0,
          (SELECT count(*) FROM item_feed) - (SELECT count(*) FROM ld_items), (SELECT count(*) FROM ld_items)"""
)
DROPPED_ROWS_QUARANTINE_SQL = query(
    """SELECT 'customers' AS table_name, r.src_file, r.src_line, 'duplicate_email' AS reason,
          r.n - (CASE WHEN k.src_file IS NULL THEN 0 ELSE 1 END) AS copies
   FROM (SELECT src_file, src_line, count(*) AS n FROM cust_feed GROUP BY src_file, src_line) r
   LEFT JOIN ld_customers k USING (src_file, src_line)
   WHERE r.n - (CASE WHEN k.src_file IS NULL THEN 0 ELSE 1 END) > 0
   UNION ALL
   SELECT 'orders', src_file, src_line,
          CASE WHEN customer_id IS NULL THEN 'no_customer_id'
               WHEN customer_id NOT IN (SELECT customer_id FROM c_staged WHERE customer_id IS NOT NULL)
               THEN 'unknown_customer' ELSE 'customer_dropped' END,
          count(*)
   FROM o_staged
   WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM ld_customers WHERE customer_id IS NOT NULL)
   GROUP BY src_file, src_line, customer_id
   UNION ALL
   SELECT 'order_items', src_file, src_line,
          CASE WHEN order_id IS NULL THEN 'no_order_id'
               WHEN order_id NOT IN (SELECT order_id FROM o_staged) THEN 'unknown_order'
               ELSE 'order_dropped' END,
          count(*)
   FROM i_staged
   WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM ld_orders)
   GROUP BY src_file, src_line, order_id"""
)
DUPLICATE_CUSTOMER_MAP_SQL = query(
    """SELECT d.dropped_customer_id, k.customer_id AS kept_customer_id, d.email,
          (SELECT count(DISTINCT o.order_id) FROM o_staged o WHERE o.customer_id = d.dropped_customer_id) AS lost_orders
   FROM (SELECT DISTINCT customer_id AS dropped_customer_id, email FROM c_clean
         WHERE email IS NOT NULL
           AND customer_id NOT IN (SELECT customer_id FROM ld_customers WHERE customer_id IS NOT NULL)) d
   JOIN ld_customers k ON d.email = k.email"""
)

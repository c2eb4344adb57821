"""Named integrity and data-quality jobs over the staged (landed, typed) feeds,
before anything is dropped. The same checks guard the load (see ``warehouse``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.functions import ORDER_STATUSES, STORED_STATUSES
from orderwright.operators import views as V
from orderwright.operators.constraints import (
    Rule,
    count_rules,
    key_violations,
    null_violations,
    predicate_violations,
    reference_violations,
)
from orderwright.operators.conform import failed_columns_sql, stage_customers, stage_order_items, stage_orders
from orderwright.operators.dedup import distinct_records, exact_duplicates
from orderwright.plans.feeds_sql import query
from orderwright.schema import ORDER_ITEMS, ORDERS, RECORD_KEY
from orderwright.sources import read_cust_feed, read_item_feed, read_order_feed


class Staged:
    """The three feeds of ``feed_dir``, typed but with every landed row.

    Each check plans only the columns it reads, so a check of keys never parses a date."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.cust_feed = read_cust_feed(spark, feed_dir)
        self.order_feed = read_order_feed(spark, feed_dir)
        self.item_feed = read_item_feed(spark, feed_dir)
        self.customers = stage_customers(self.cust_feed)
        self.orders = stage_orders(self.order_feed)
        self.order_items = stage_order_items(self.item_feed)


def primary_key_violations(staged: Staged) -> DataFrame:
    return (
        key_violations(staged.customers, ["customer_id"], "customers")
        .unionByName(key_violations(staged.orders, ["order_id"], "orders"))
        .unionByName(key_violations(staged.order_items, ["order_id", "line_no"], "order_items"))
    )


def not_null_violations(staged: Staged) -> DataFrame:
    required_orders = [c for c in ORDERS.required if c != "order_id"]
    return null_violations(staged.orders, required_orders, "orders").unionByName(
        null_violations(staged.order_items, ORDER_ITEMS.required, "order_items")
    )


def foreign_key_violations(staged: Staged) -> DataFrame:
    return reference_violations(staged.orders, staged.customers, "customer_id", "orders").unionByName(
        reference_violations(staged.order_items, staged.orders, "order_id", "order_items")
    )


def predicate_rule_violations(staged: Staged) -> DataFrame:
    email = predicate_violations(
        staged.customers,
        [Rule("email_lowercase", F.col("email") == F.lower("email"), F.col("email"))],
    )
    status = predicate_violations(
        staged.orders,
        [Rule("status_domain", F.col("status").isin(list(STORED_STATUSES)), F.col("status"))],
    )
    return email.unionByName(status)


def check_primary_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Repeated or NULL keys among all landed rows (copies count twice):
    ``customer_id``; ``order_id``; (``order_id``, ``line_no``)."""
    return primary_key_violations(Staged(spark, feed_dir))


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """NULLs (including failed conversions) in the required order and line columns."""
    return not_null_violations(Staged(spark, feed_dir))


def check_foreign_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders whose non-NULL customer id, and lines whose non-NULL order id, match no
    landed parent record at all."""
    return foreign_key_violations(Staged(spark, feed_dir))


def check_predicates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """E-mails that are not lower-case and statuses outside the six stored values."""
    return predicate_rule_violations(Staged(spark, feed_dir))


def dq_duplicate_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """E-mails (ignoring case, untrimmed) held by more than one landed customer
    record, with all their customer ids."""
    records = distinct_records(Staged(spark, feed_dir).customers.select("customer_id", "email", *RECORD_KEY))
    return V.dq_duplicate_customers(records)


def dq_orphaned_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Landed order records whose customer id is NULL or on no landed customer row."""
    staged = Staged(spark, feed_dir)
    orders = distinct_records(
        staged.orders.select("order_id", "customer_id", "order_ts", "status", *RECORD_KEY)
    )
    return V.dq_orphaned_orders(orders, staged.customers, extra=RECORD_KEY)


def dq_invalid_order_items_staged(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Landed line records with a non-positive quantity or price, before prices are
    made absolute and orphans dropped."""
    items = Staged(spark, feed_dir).order_items
    flagged = V.dq_invalid_order_items(items, extra=RECORD_KEY)
    return flagged.dropDuplicates(list(RECORD_KEY))


def dq_raw_status_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivered status texts outside the five known values (NULL is its own value):
    landed records and distinct orders carrying each."""
    feed = read_order_feed(spark, feed_dir)
    records = distinct_records(
        feed.where(~F.coalesce(F.col("status").isin(list(ORDER_STATUSES)), F.lit(False)))
        .select("status", "order_id", *RECORD_KEY)
    )
    return records.groupBy(F.col("status").alias("status_value")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("order_id").alias("orders")
    )


def exact_duplicate_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Landed rows ingested more than once (identical in every column), per feed."""
    staged = Staged(spark, feed_dir)
    return (
        exact_duplicates(staged.cust_feed, "cust_feed")
        .unionByName(exact_duplicates(staged.order_feed, "order_feed"))
        .unionByName(exact_duplicates(staged.item_feed, "item_feed"))
    )


def feed_file_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per feed and landed file: rows, distinct records, highest record number, and
    first and last landing time. rows > records means a file was ingested twice;
    max_line > records means records are missing."""
    staged = Staged(spark, feed_dir)
    landed = (
        staged.cust_feed.select(F.lit("cust_feed").alias("feed"), "src_file", "src_line", "landed_at")
        .unionByName(staged.order_feed.select(F.lit("order_feed").alias("feed"), "src_file", "src_line", "landed_at"))
        .unionByName(staged.item_feed.select(F.lit("item_feed").alias("feed"), "src_file", "src_line", "landed_at"))
    )
    return landed.groupBy("feed", "src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("src_line").alias("records"),
        F.max("src_line").alias("max_line"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def quality_counts(staged: Staged) -> DataFrame:
    """One violation count per (check, table), zero counts included (14 rows).

    Keys, NULLs, predicates and conversions of a feed are counted in one pass over it.
    Orphaned orders are those of unknown customers and those without a customer id."""
    nulls = lambda columns: " + ".join(f"int(`{c}` IS NULL)" for c in columns)
    failed = lambda table: f"size({failed_columns_sql(table)})"
    statuses = ", ".join(f"'{s}'" for s in STORED_STATUSES)
    order_rules = {
        "not_null": nulls(c for c in ORDERS.required if c != "order_id"),
        "predicates": f"status NOT IN ({statuses})",
        "conversion": failed("orders"),
        "orphaned_orders": "customer_id IS NULL",
    }
    rules = [
        count_rules(staged.customers, ["customer_id"], "customers", {"predicates": "email <> lower(email)", "conversion": failed("customers")}, RECORD_KEY),
        count_rules(staged.orders, ["order_id"], "orders", order_rules, RECORD_KEY),
        count_rules(
            staged.order_items, ["order_id", "line_no"], "order_items",
            {"not_null": nulls(ORDER_ITEMS.required), "conversion": failed("order_items")}, RECORD_KEY,
        ),
    ]
    count = lambda df, table, *names: df.agg(F.count(F.lit(1)).alias("n")).select(
        F.explode(F.array(*map(F.lit, names))).alias("rule"), F.lit(table).alias("table_name"), "n"
    )
    emails = distinct_records(staged.customers.select("customer_id", "email", *RECORD_KEY)).where("email IS NOT NULL")
    repeated = emails.groupBy(F.lower("email")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    unknown_customer = reference_violations(staged.orders, staged.customers, "customer_id", "orders")
    unknown_order = reference_violations(staged.order_items, staged.orders, "order_id", "order_items")
    parts = [
        *rules,
        count(repeated, "customers", "duplicate_emails"),
        count(unknown_customer, "orders", "foreign_key", "orphaned_orders"),
        count(unknown_order, "order_items", "foreign_key"),
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .where("rule <> 'rows'")
        .groupBy(F.col("rule").alias("check_name"), "table_name")
        .agg(F.sum("n").alias("violations"))
    )


def staged_quality_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every integrity and quality check on the staged feeds at once: one violation
    count per check and table."""
    return quality_counts(Staged(spark, feed_dir))


# Reference SQL (DuckDB) of the jobs above, used by the tests. The bodies without
# the feed CTEs are kept apart so the summary of counts can reuse them.

_PK_BODY = """SELECT 'customers' AS table_name, coalesce(CAST(customer_id AS VARCHAR), 'NULL') AS key_value,
          count(*) AS occurrences
   FROM c_staged GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
   UNION ALL SELECT 'orders', coalesce(CAST(order_id AS VARCHAR), 'NULL'), count(*)
   FROM o_staged GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
   UNION ALL SELECT 'order_items',
          coalesce(CAST(order_id AS VARCHAR), 'NULL') || '|' || coalesce(CAST(line_no AS VARCHAR), 'NULL'), count(*)
   FROM i_staged GROUP BY order_id, line_no HAVING count(*) > 1 OR order_id IS NULL OR line_no IS NULL"""
_NN_BODY = " UNION ALL ".join(
    [f"SELECT 'orders' AS table_name, src_file, src_line, '{c}' AS column_name FROM o_records WHERE {c} IS NULL"
     for c in ("customer_id", "order_ts", "status", "total_amount")]
    + [f"SELECT 'order_items', src_file, src_line, '{c}' FROM i_records WHERE {c} IS NULL"
       for c in ("order_id", "line_no", "sku", "quantity", "unit_price")]
)
_FK_BODY = """SELECT 'orders' AS table_name, src_file, src_line, CAST(customer_id AS BIGINT) AS ref_id FROM o_records
   WHERE customer_id IS NOT NULL
     AND customer_id NOT IN (SELECT customer_id FROM c_staged WHERE customer_id IS NOT NULL)
   UNION ALL SELECT 'order_items', src_file, src_line, order_id FROM i_records
   WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o_staged WHERE order_id IS NOT NULL)"""
_PRED_BODY = """SELECT 'email_lowercase' AS rule, src_file, src_line, email AS value FROM c_records
   WHERE email <> lower(email)
   UNION ALL SELECT 'status_domain', src_file, src_line, status FROM o_records
   WHERE status NOT IN ('placed', 'processing', 'shipped', 'cancelled', 'refunded', 'unknown')"""
_DUP_EMAIL_BODY = """SELECT lower(email) AS normalised_email, count(*) AS occurrences,
          list(customer_id ORDER BY customer_id) AS customer_ids
   FROM c_records WHERE email IS NOT NULL GROUP BY lower(email) HAVING count(*) > 1"""
_ORPHAN_BODY = """SELECT order_id, customer_id, order_ts, status, src_file, src_line FROM o_records
   WHERE customer_id IS NULL
      OR customer_id NOT IN (SELECT customer_id FROM c_staged WHERE customer_id IS NOT NULL)"""

CHECK_PRIMARY_KEY_SQL = query(_PK_BODY)
CHECK_NOT_NULL_SQL = query(_NN_BODY)
CHECK_FOREIGN_KEY_SQL = query(_FK_BODY)
CHECK_PREDICATES_SQL = query(_PRED_BODY)
DQ_DUPLICATE_CUSTOMERS_SQL = query(_DUP_EMAIL_BODY)
DQ_ORPHANED_ORDERS_SQL = query(_ORPHAN_BODY)
DQ_INVALID_ORDER_ITEMS_STAGED_SQL = query(
    """SELECT order_id, line_no, sku, quantity, unit_price,
          CASE WHEN quantity <= 0 AND unit_price <= 0 THEN 'invalid quantity and unit_price'
               WHEN quantity <= 0 THEN 'invalid quantity'
               WHEN unit_price <= 0 THEN 'invalid unit_price' END AS reason,
          src_file, src_line
   FROM i_records WHERE quantity <= 0 OR unit_price <= 0"""
)
DQ_RAW_STATUS_VALUES_SQL = query(
    """SELECT status AS status_value, count(*) AS records, count(DISTINCT order_id) AS orders FROM o_records
   WHERE status IS NULL OR status NOT IN ('placed', 'processing', 'shipped', 'cancelled', 'refunded')
   GROUP BY status"""
)
EXACT_DUPLICATE_ROWS_SQL = """SELECT 'cust_feed' AS table_name, src_file, src_line, count(*) AS copies FROM cust_feed
   GROUP BY ALL HAVING count(*) > 1
   UNION ALL SELECT 'order_feed', src_file, src_line, count(*) FROM order_feed GROUP BY ALL HAVING count(*) > 1
   UNION ALL SELECT 'item_feed', src_file, src_line, count(*) FROM item_feed GROUP BY ALL HAVING count(*) > 1"""
FEED_FILE_PROFILE_SQL = """SELECT feed, src_file, count(*) AS rows, count(DISTINCT src_line) AS records,
          max(src_line) AS max_line, min(landed_at) AT TIME ZONE 'UTC' AS first_landed,
          max(landed_at) AT TIME ZONE 'UTC' AS last_landed
   FROM (SELECT 'cust_feed' AS feed, src_file, src_line, landed_at FROM cust_feed
         UNION ALL SELECT 'order_feed', src_file, src_line, landed_at FROM order_feed
         UNION ALL SELECT 'item_feed', src_file, src_line, landed_at FROM item_feed)
   GROUP BY feed, src_file"""


def _count_of(check: str, table: str, body: str, where: str = "true") -> str:
    return f"SELECT '{check}' AS check_name, '{table}' AS table_name, (SELECT count(*) FROM ({body}) WHERE {where}) AS violations"


def _staged_quality_checks_sql() -> str:
    from orderwright.plans.staging import CONFORM_VIOLATIONS_SQL
    from orderwright.plans.feeds_sql import FEEDS_CTE

    conversion = CONFORM_VIOLATIONS_SQL[len(FEEDS_CTE):]
    parts = [
        _count_of("primary_key", t, _PK_BODY, f"table_name = '{t}'") for t in ("customers", "orders", "order_items")
    ]
    parts += [_count_of("not_null", t, _NN_BODY, f"table_name = '{t}'") for t in ("orders", "order_items")]
    parts += [_count_of("foreign_key", t, _FK_BODY, f"table_name = '{t}'") for t in ("orders", "order_items")]
    parts += [
        _count_of("predicates", "customers", _PRED_BODY, "rule = 'email_lowercase'"),
        _count_of("predicates", "orders", _PRED_BODY, "rule = 'status_domain'"),
    ]
    parts += [_count_of("conversion", t, conversion, f"table_name = '{t}'") for t in ("customers", "orders", "order_items")]
    parts += [
        _count_of("duplicate_emails", "customers", _DUP_EMAIL_BODY),
        _count_of("orphaned_orders", "orders", _ORPHAN_BODY),
    ]
    return query(" UNION ALL ".join(parts))


STAGED_QUALITY_CHECKS_SQL = _staged_quality_checks_sql()


def order_resends(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders delivered as more than one landed record (re-sent later, often with
    another status): records, distinct delivered statuses, and the first and last
    status in file order. Shows which status changes the load's key check rejects."""
    records = distinct_records(
        read_order_feed(spark, feed_dir).select("order_id", "status", *RECORD_KEY)
    )
    order_key = F.struct("src_file", "src_line")
    return (
        records.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.coalesce(F.col("status"), F.lit("\u0000null"))).alias("distinct_statuses"),
            F.min_by("status", order_key).alias("first_status"),
            F.max_by("status", order_key).alias("last_status"),
        )
        .where(F.col("records") > 1)
    )


def customer_resends(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer ids delivered as more than one landed record, with how many distinct
    cleaned e-mails, names and country codes their records carry, and the first and
    last file. A re-send with a new e-mail survives deduplication twice and breaks
    the customer key."""
    from orderwright.functions import clean_email

    staged = stage_customers(read_cust_feed(spark, feed_dir))
    records = distinct_records(
        staged.select("customer_id", clean_email("email").alias("email"), "full_name", "country_code", *RECORD_KEY)
    )
    # Distinct counts multiply rows before the shuffle, so only re-sent ids get that far.
    landed = staged.select("customer_id", *RECORD_KEY).distinct().groupBy("customer_id").count()
    resent = landed.where("count > 1").select(F.col("customer_id").alias("resent_id"))
    return (
        records.join(resent, F.col("customer_id").eqNullSafe(F.col("resent_id")), "left_semi")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("email").alias("distinct_emails"),
            F.count_distinct("full_name").alias("distinct_names"),
            F.count_distinct("country_code").alias("distinct_countries"),
            F.min("src_file").alias("first_file"),
            F.max("src_file").alias("last_file"),
        )
    )


ORDER_RESENDS_SQL = query(
    """SELECT order_id, count(*) AS records,
          count(DISTINCT coalesce(status, chr(0) || 'null')) AS distinct_statuses,
          first(status ORDER BY src_file, src_line) AS first_status,
          last(status ORDER BY src_file, src_line) AS last_status
   FROM (SELECT DISTINCT order_id, status, src_file, src_line FROM order_feed)
   GROUP BY order_id HAVING count(*) > 1"""
)
CUSTOMER_RESENDS_SQL = query(
    """SELECT customer_id, count(*) AS records, count(DISTINCT email) AS distinct_emails,
          count(DISTINCT full_name) AS distinct_names, count(DISTINCT country_code) AS distinct_countries,
          min(src_file) AS first_file, max(src_file) AS last_file
   FROM (SELECT DISTINCT customer_id, email, full_name, country_code, src_file, src_line FROM c_clean)
   GROUP BY customer_id HAVING count(*) > 1"""
)

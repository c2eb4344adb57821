"""The seven named views (three analytical, four data-quality), as DataFrame functions.

Each takes the tables it reads as DataFrames, so the same definition runs over the
stored tables or over staged feed rows. Revenue is the plain sum of amounts over all
statuses and currencies, unconverted; order totals are not reconciled with lines
(see ``analytics.order_line_reconciliation`` for that).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwright.functions import UNKNOWN_STATUS, utc_date
from orderwright.operators.orphans import unreferenced

MONEY_SUM = "decimal(22,2)"
LINE_MONEY_SUM = "decimal(38,2)"

# SQL names of the views, in report order.
VIEW_NAMES = (
    "vw_daily_metrics",
    "vw_top_customers",
    "vw_top_skus",
    "vw_dq_duplicate_customers",
    "vw_dq_orphaned_orders",
    "vw_dq_invalid_order_items",
    "vw_dq_invalid_order_status",
)


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` computed in decimal and rounded half away from zero to 2
    places (10,001 orders totalling 50.00 give 0.00, not the 0.01 that ``avg``'s
    intermediate rounding would give)."""
    return F.round(total / count.cast("decimal(20,0)"), 2).cast(MONEY_SUM)


def line_revenue() -> Column:
    """Revenue of an order line: unit price times quantity, exact."""
    return F.col("unit_price") * F.col("quantity")


def daily_metrics(orders: DataFrame) -> DataFrame:
    """Per UTC calendar day with orders: count, exact revenue and mean order value."""
    return (
        orders.groupBy(utc_date("order_ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"),
        )
        .select(
            "date",
            "orders_count",
            "total_revenue",
            exact_mean(F.col("total_revenue"), F.col("orders_count")).alias("average_order_value"),
        )
    )


def customer_spend(orders: DataFrame) -> DataFrame:
    """Exact lifetime spend per customer id (aggregated before any join, so a
    customer with many orders collapses map-side)."""
    return orders.groupBy("customer_id").agg(
        F.sum("total_amount").cast(MONEY_SUM).alias("lifetime_spend")
    )


def top_customers(customers: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime spend; ties by id ascending.

    Customers without orders are absent; zero spend is kept."""
    spend = customer_spend(orders)
    joined = spend.join(customers.select("customer_id", "email", "full_name"), "customer_id")
    return (
        joined.orderBy(F.col("lifetime_spend").desc(), F.col("customer_id").asc())
        .limit(k)
        .select("customer_id", "email", "full_name", "lifetime_spend")
    )


def sku_totals(items: DataFrame) -> DataFrame:
    """Per exact SKU text: revenue (sum of price x quantity) and units sold."""
    return items.groupBy("sku").agg(
        F.sum(line_revenue()).cast(LINE_MONEY_SUM).alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
    )


def top_skus(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the highest revenue, ranked by revenue only, ties by SKU."""
    return sku_totals(items).orderBy(F.col("total_revenue").desc(), F.col("sku").asc()).limit(k)


def dq_duplicate_customers(customers: DataFrame) -> DataFrame:
    """E-mails held by more than one customer row, ignoring case, with all their ids
    ascending (repeats kept). NULL e-mails are left out; nothing is trimmed."""
    return (
        customers.where(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("normalised_email"))
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("occurrences") > 1)
    )


def dq_orphaned_orders(orders: DataFrame, customers: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Orders whose customer id is NULL or matches no customer row."""
    orphans = unreferenced(orders, customers, "customer_id", include_null=True)
    return orphans.select("order_id", "customer_id", "order_ts", "status", *extra)


def invalid_item_reason() -> Column:
    quantity_bad = F.col("quantity") <= 0
    price_bad = F.col("unit_price") <= 0
    return (
        F.when(quantity_bad & price_bad, F.lit("invalid quantity and unit_price"))
        .when(quantity_bad, F.lit("invalid quantity"))
        .when(price_bad, F.lit("invalid unit_price"))
    )


def dq_invalid_order_items(items: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines with a non-positive quantity or unit price, with the first reason that
    applies. A comparison with NULL is unknown and flags nothing by itself."""
    return items.where((F.col("quantity") <= 0) | (F.col("unit_price") <= 0)).select(
        "order_id", "line_no", "sku", "quantity", "unit_price",
        invalid_item_reason().alias("reason"), *extra,
    )


def dq_invalid_order_status(orders: DataFrame) -> DataFrame:
    """Orders whose status was coerced to ``'unknown'``."""
    return orders.where(F.col("status") == UNKNOWN_STATUS).select(
        "order_id", "customer_id", "order_ts", "status"
    )


def all_views(customers: DataFrame, orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """The seven views over three tables, keyed by SQL name, in report order. Read
    directly, the daily view returns its rows sorted by date."""
    return {
        "vw_daily_metrics": daily_metrics(orders).orderBy("date"),
        "vw_top_customers": top_customers(customers, orders),
        "vw_top_skus": top_skus(items),
        "vw_dq_duplicate_customers": dq_duplicate_customers(customers),
        "vw_dq_orphaned_orders": dq_orphaned_orders(orders, customers),
        "vw_dq_invalid_order_items": dq_invalid_order_items(items),
        "vw_dq_invalid_order_status": dq_invalid_order_status(orders),
    }


def register_views(customers: DataFrame, orders: DataFrame, items: DataFrame) -> list[str]:
    """Create or replace the seven views as temporary SQL views; idempotent."""
    for name, view in all_views(customers, orders, items).items():
        view.createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def views_exist(spark) -> bool:
    """Whether the session has the seven views."""
    return spark.catalog.tableExists(VIEW_NAMES[0])


def drop_views(spark) -> None:
    """Drop the seven views if they exist."""
    for name in VIEW_NAMES:
        spark.catalog.dropTempView(name)

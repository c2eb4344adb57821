"""Conform landed feed rows to the stored types.

``stage_*`` keeps every landed row (copies included) and adds, beside each typed
column, the delivered text it came from (``raw_*``), so that a value that was
present but could not be stored stays visible. Missing-value markers are removed
from the CSV feeds' text first; the JSON order feed keeps its text. Each stage is a
single projection written as SQL expressions, so it plans in one call and fuses
into the scan's whole-stage code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwright.functions.numeric import to_boolean_sql, to_int_id_sql, to_int_sql, to_money_sql
from orderwright.functions.sqltext import literal_list
from orderwright.functions.temporal import to_utc_date_sql, to_utc_timestamp_mixed_sql
from orderwright.functions.text import MISSING_TOKENS, missing_to_null_sql
from orderwright.schema import CSV_TEXT_COLUMNS, LANDING_COLUMNS, RECORD_KEY, TABLES


def _landing() -> list[str]:
    return [f"`{c}`" for c in LANDING_COLUMNS]


def stage_customers(feed: DataFrame, tokens: Iterable[str] = MISSING_TOKENS, keep: Iterable[str] = ()) -> DataFrame:
    """Typed customer rows: ``customer_id`` INT, ``signup_date`` DATE (UTC),
    ``is_active`` BOOLEAN; ``email``, ``full_name``, ``country_code`` as delivered
    text. When the feed has no ``is_active`` column every row is active. ``keep`` lists
    further SQL expressions over the feed to carry along, here and in the other stages."""
    tokens = tuple(tokens)
    text = {c: missing_to_null_sql(f"`{c}`", tokens) for c in CSV_TEXT_COLUMNS["cust_feed"] if c in feed.columns}
    has_flag = "is_active" in feed.columns
    return feed.selectExpr(
        f"{to_int_id_sql('customer_id')} AS customer_id",
        f"{text['email']} AS email",
        f"{text['full_name']} AS full_name",
        f"{to_utc_date_sql(text['signup_date'])} AS signup_date",
        f"{text['country_code']} AS country_code",
        f"{to_boolean_sql(text['is_active']) if has_flag else 'true'} AS is_active",
        *_landing(),
        "customer_id AS raw_customer_id",
        f"{text['signup_date']} AS raw_signup_date",
        f"{text['is_active'] if has_flag else 'CAST(NULL AS STRING)'} AS raw_is_active",
        *keep,
    )


def stage_orders(feed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Typed order rows: ``customer_id`` INT, ``order_ts`` UTC TIMESTAMP,
    ``total_amount`` DECIMAL(12,2); ``status`` and ``currency`` as delivered."""
    return feed.selectExpr(
        "order_id",
        f"{to_int_id_sql('customer_id')} AS customer_id",
        f"{to_utc_timestamp_mixed_sql('order_ts')} AS order_ts",
        "status",
        f"{to_money_sql('total_amount')} AS total_amount",
        "currency",
        *_landing(),
        "customer_id AS raw_customer_id",
        "order_ts AS raw_order_ts",
        "total_amount AS raw_total_amount",
        *keep,
    )


def stage_order_items(feed: DataFrame, tokens: Iterable[str] = MISSING_TOKENS, keep: Iterable[str] = ()) -> DataFrame:
    """Typed item rows: ``quantity`` INT from integer text, ``unit_price``
    DECIMAL(12,2) with its sign; ``sku`` and ``category`` as delivered text."""
    tokens = tuple(tokens)
    text = {c: missing_to_null_sql(f"`{c}`", tokens) for c in CSV_TEXT_COLUMNS["item_feed"]}
    return feed.selectExpr(
        "order_id",
        "line_no",
        f"{text['sku']} AS sku",
        f"{to_int_sql(text['quantity'])} AS quantity",
        f"{to_money_sql(text['unit_price'])} AS unit_price",
        f"{text['category']} AS category",
        *_landing(),
        f"{text['quantity']} AS raw_quantity",
        f"{text['unit_price']} AS raw_unit_price",
        *keep,
    )


# (target column, delivered column) pairs whose conversion can fail, per table.
CONVERSIONS = {
    "customers": (("customer_id", "raw_customer_id"), ("signup_date", "raw_signup_date"),
                  ("is_active", "raw_is_active")),
    "orders": (("customer_id", "raw_customer_id"), ("order_ts", "raw_order_ts"),
               ("total_amount", "raw_total_amount")),
    "order_items": (("quantity", "raw_quantity"), ("unit_price", "raw_unit_price")),
}
# Text columns with a storage length limit, in characters.
LENGTH_LIMITS = {"customers": (("country_code", 2),), "orders": (("currency", 3),)}


def violation_cells(table: str) -> list[tuple[str, str, str]]:
    """(column name, SQL of "cannot be stored", SQL of the delivered text) per rule."""
    cells = [
        (target, f"({raw} IS NOT NULL AND {target} IS NULL)", f"CAST({raw} AS STRING)")
        for target, raw in CONVERSIONS[table]
    ]
    cells += [
        (name, f"coalesce(char_length({name}) > {limit}, false)", name)
        for name, limit in LENGTH_LIMITS.get(table, ())
    ]
    return cells


def any_violation_sql(table: str) -> str:
    return " OR ".join(failed for _, failed, _ in violation_cells(table))


def failed_columns_sql(table: str) -> str:
    """SQL of the array of column names whose delivered value cannot be stored, in table order."""
    cells = sorted(violation_cells(table), key=lambda cell: TABLES[table].columns.index(cell[0]))
    parts = ", ".join(f"CASE WHEN {failed} THEN '{name}' END" for name, failed, _ in cells)
    return f"array_compact(array({parts}))"


def _explode_hits(df: DataFrame, table_label: str, condition: str, hits: str) -> DataFrame:
    return (
        df.where(condition)
        .selectExpr(f"'{table_label}' AS table_name", *[f"`{k}`" for k in RECORD_KEY], f"explode({hits}) AS hit")
        .selectExpr("table_name", *RECORD_KEY, "hit.column_name", "hit.raw_value")
        .dropDuplicates(["table_name", *RECORD_KEY, "column_name"])
    )


def conversion_violations(staged: DataFrame, table: str) -> DataFrame:
    """One row per (``src_file``, ``src_line``, ``column_name``) of a staged table whose
    delivered value was present but could not be stored in its type or length.

    Rows are filtered before they are exploded and deduplicated, so only offending
    records are shuffled."""
    structs = ", ".join(
        f"CASE WHEN {failed} THEN named_struct('column_name', '{name}', 'raw_value', {raw}) END"
        for name, failed, raw in violation_cells(table)
    )
    return _explode_hits(staged, table, any_violation_sql(table), f"array_compact(array({structs}))")


def missing_token_hits(feed: DataFrame, table: str, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """One row per (``src_file``, ``src_line``, ``column_name``) of a CSV feed whose
    text is a missing-value marker and so becomes NULL."""
    listed = literal_list(tokens)
    columns = [c for c in CSV_TEXT_COLUMNS[table] if c in feed.columns]
    condition = " OR ".join(f"coalesce(`{c}` IN ({listed}), false)" for c in columns)
    structs = ", ".join(
        f"CASE WHEN `{c}` IN ({listed}) THEN named_struct('column_name', '{c}', 'raw_value', `{c}`) END"
        for c in columns
    )
    return _explode_hits(feed, table, condition, f"array_compact(array({structs}))")


def failed_columns(table: str) -> Column:
    return F.expr(failed_columns_sql(table))

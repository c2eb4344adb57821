"""Coercion of coded values to a closed domain."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column

from orderwright.functions.sqltext import column, ident, literal_list, quote

# Order statuses the shop recognises, and the value that replaces anything else.
ORDER_STATUSES: tuple[str, ...] = ("placed", "processing", "shipped", "cancelled", "refunded")
UNKNOWN_STATUS = "unknown"
STORED_STATUSES: tuple[str, ...] = ORDER_STATUSES + (UNKNOWN_STATUS,)


def coerce_to_domain_sql(expr: str, allowed: Iterable[str], fallback: str) -> str:
    return f"(CASE WHEN {expr} IN ({literal_list(allowed)}) THEN {expr} ELSE {quote(fallback)} END)"


def coerce_to_domain(col: str, allowed: Iterable[str], fallback: str) -> Column:
    """The value when it is exactly one of ``allowed`` (case-sensitive, untrimmed);
    otherwise ``fallback``. NULL also becomes ``fallback``, so the result is never NULL."""
    return column(coerce_to_domain_sql(ident(col), allowed, fallback))


def normalize_status_sql(expr: str) -> str:
    return coerce_to_domain_sql(expr, ORDER_STATUSES, UNKNOWN_STATUS)


def normalize_status(col: str) -> Column:
    """Order status coerced to the five known values or ``'unknown'``."""
    return column(normalize_status_sql(ident(col)))

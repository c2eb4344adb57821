"""Mixed-format date and timestamp parsing to UTC, independent of the session time zone.

Each accepted layout is one regular expression. A value that matches is rewritten,
in one ``regexp_replace``, to a canonical ``yyyy-M-d[THH:mm[:ss][.ffffff]]zone``
text whose zone is always explicit (``Z`` where the text has none: text without a
zone is UTC), and ``try_to_timestamp`` turns it into an instant. Because the offset is always
explicit, the instant never depends on ``spark.sql.session.timeZone``. Impossible
dates (``2021-02-30``) and out-of-range clock values give NULL through the strict
parser; text matching no layout gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column

from orderwright.functions.sqltext import column, ident, quote, raw_pattern
from orderwright.functions.text import strip_whitespace_sql

CANONICAL_FORMAT = "yyyy-M-d['T'H:m[:s][.SSSSSS]]XXX"

_YMD = r"(\d{4})([-/])(\d{2})\2(\d{2})"  # groups 1-4 (2 is the separator)
_MDY = r"(\d{1,2})/(\d{1,2})/(\d{4})"  # groups 1-3
_ZONE = r"(Z|[+-]\d{2}:\d{2})"

# Each layout is (pattern, replacement): the replacement rewrites a matching value
# to the canonical text, zone included ('Z' where the text has none).
# Order timestamps: yyyy-MM-dd or yyyy/MM/dd, 'T' or space, HH:mm:ss[.fraction],
# optionally 'Z' or +-hh:mm (fraction digits beyond the sixth are dropped); and
# month-first M/d/yyyy H:mm[:ss], always UTC.
_ORDER_TIME = r"[T ](\d{2}):(\d{2})(:\d{2})(?:(\.\d{1,6})\d*)?"
ORDER_TS_LAYOUTS = (
    (rf"\A{_YMD}{_ORDER_TIME}{_ZONE}\z", "$1-$3-$4T$5:$6$7$8$9"),
    (rf"\A{_YMD}{_ORDER_TIME}\z", "$1-$3-$4T$5:$6$7$8Z"),
    (rf"\A{_MDY} (\d{{1,2}}):(\d{{2}})(:\d{{2}})?\z", "$3-$1-$2T$4:$5$6Z"),
)
# Signup dates: yyyy-MM-dd, yyyy/MM/dd or M/d/yyyy, optionally a space or 'T' and
# H:mm[:ss[.fraction]], optionally 'Z' or +-hh:mm; most carry a date only.
_SIGNUP_TIME = r"[T ](\d{1,2}):(\d{2})(?:(:\d{2})(?:(\.\d{1,6})\d*)?)?"
SIGNUP_LAYOUTS = (
    (rf"\A{_YMD}\z", "$1-$3-$4Z"),
    (rf"\A{_MDY}\z", "$3-$1-$2Z"),
    (rf"\A{_YMD}{_ZONE}\z", "$1-$3-$4$5"),
    (rf"\A{_MDY}{_ZONE}\z", "$3-$1-$2$4"),
    (rf"\A{_YMD}{_SIGNUP_TIME}{_ZONE}\z", "$1-$3-$4T$5:$6$7$8$9"),
    (rf"\A{_YMD}{_SIGNUP_TIME}\z", "$1-$3-$4T$5:$6$7$8Z"),
    (rf"\A{_MDY}{_SIGNUP_TIME}{_ZONE}\z", "$3-$1-$2T$4:$5$6$7$8"),
    (rf"\A{_MDY}{_SIGNUP_TIME}\z", "$3-$1-$2T$4:$5$6$7Z"),
)


def parse_layouts_sql(expr: str, layouts: tuple[tuple[str, str], ...]) -> str:
    """SQL of the UTC instant of ``expr`` under the first matching layout: one
    ``RLIKE`` per layout tried and a single ``regexp_replace`` for the match."""
    branches = " ".join(
        f"WHEN {expr} RLIKE {raw_pattern(p)} "
        f"THEN try_to_timestamp(regexp_replace({expr}, {raw_pattern(p)}, {quote(repl)}), {quote(CANONICAL_FORMAT)})"
        for p, repl in layouts
    )
    return f"(CASE {branches} END)"


def to_utc_timestamp_mixed_sql(expr: str) -> str:
    return parse_layouts_sql(expr, ORDER_TS_LAYOUTS)


def to_utc_timestamp_mixed(col: str) -> Column:
    """Parse an order timestamp in one of the accepted layouts to its UTC instant.

    ``2024-03-01T08:12:00+02:00`` -> 06:12 UTC; text without a zone is UTC; the
    month-first form ``3/5/2024 14:30`` is UTC. Anything else, surrounding spaces
    included, gives NULL."""
    return column(to_utc_timestamp_mixed_sql(ident(col)))


def utc_date_sql(ts: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({ts}) / 86400) AS INT))"


def to_utc_date_sql(expr: str) -> str:
    return utc_date_sql(parse_layouts_sql(f"({strip_whitespace_sql(expr)})", SIGNUP_LAYOUTS))


def to_utc_date(col: str) -> Column:
    """Parse a signup date in one of the accepted layouts to the UTC calendar date.

    Surrounding whitespace is ignored. A time and offset, when present, move the
    instant before the date is taken: ``2021-06-01T01:00:00+02:00`` -> 2021-05-31."""
    return column(to_utc_date_sql(ident(col)))


def utc_date(col: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return column(utc_date_sql(ident(col)))


def utc_month(col: str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return column(f"trunc({utc_date_sql(ident(col))}, 'MM')")

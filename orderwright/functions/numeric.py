"""Exact conversion of delivered number and flag text to typed values."""

from __future__ import annotations

from pyspark.sql import Column

from orderwright.functions.sqltext import column, ident, literal_list, raw_pattern
from orderwright.functions.text import strip_whitespace_sql

MONEY_TYPE = "decimal(12,2)"

# Plain decimal text: optional sign, digits, optional point and digits, surrounding
# whitespace allowed. Group 1 keeps the sign, the integer digits and at most three
# fraction digits: rounding half away from zero to two places depends on nothing more.
DECIMAL_TEXT = r"\A\s*([+-]?\d+(?:\.\d{1,3})?)\d*\s*\z"
INTEGER_TEXT = r"\A\s*([+-]?\d+)\s*\z"

# Boolean spellings accepted for a flag, compared after lower-casing and trimming.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")


def to_money_sql(expr: str) -> str:
    # DECIMAL(18,3) is long-backed (fast) and holds every value below 10^15, far
    # beyond what can be stored; larger text fails the cast and is rejected like any
    # value of 10^10 or more, which the final cast to DECIMAL(12,2) turns into NULL.
    head = f"regexp_extract({expr}, {raw_pattern(DECIMAL_TEXT)}, 1)"
    return f"try_cast(round(try_cast({head} AS DECIMAL(18,3)), 2) AS {MONEY_TYPE})"


def to_money(col: str) -> Column:
    """Decimal text -> DECIMAL(12,2), rounded half away from zero; NULL if not storable.

    ``'1.005'`` -> 1.01, ``'250'`` -> 250.00, ``'-19.99'`` keeps its sign. Text that is
    not a plain decimal number, and magnitudes of 10^10 or more after rounding, give
    NULL."""
    return column(to_money_sql(ident(col)))


def to_int_sql(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, {raw_pattern(INTEGER_TEXT)}, 1) AS INT)"


def to_int(col: str) -> Column:
    """Integer text -> INT; NULL for other text (``'2.0'``) or values beyond 32 bits."""
    return column(to_int_sql(ident(col)))


def to_int_id_sql(expr: str) -> str:
    return f"try_cast({expr} AS INT)"


def to_int_id(col: str) -> Column:
    """A 64-bit id narrowed to INT; NULL when it does not fit in 32 bits."""
    return column(to_int_id_sql(ident(col)))


def to_boolean_sql(expr: str) -> str:
    word = f"lower({strip_whitespace_sql(expr)})"
    return (
        f"(CASE WHEN {word} IN ({literal_list(TRUE_WORDS)}) THEN true "
        f"WHEN {word} IN ({literal_list(FALSE_WORDS)}) THEN false END)"
    )


def to_boolean(col: str) -> Column:
    """Flag text -> BOOLEAN by the accepted spellings; NULL for NULL and other text."""
    return column(to_boolean_sql(ident(col)))


def absolute_sql(expr: str) -> str:
    return f"abs({expr})"


def absolute(col: str) -> Column:
    """Absolute value; zero and NULL unchanged."""
    return column(absolute_sql(ident(col)))

"""Text cleaning rules.

Each rule comes as a SQL text builder (``*_sql``, taking the SQL of its input) and a
``Column`` builder taking a column name or SQL expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column

from orderwright.functions.sqltext import column, ident, literal_list, raw_pattern

# Values a CSV feed uses for "missing": pandas' default NA markers, matched exactly
# (case and spaces included).
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Shape of an acceptable e-mail address, applied to the lower-cased text as a whole:
# local part of ASCII letters, digits and ._%+- ; '@'; domain of letters, digits,
# dots and hyphens; a dot; a top-level domain of at least two letters.
EMAIL_PATTERN = r"\A[a-z0-9._%+\-]+@[a-z0-9.\-]+\.[a-z]{2,}\z"


def missing_to_null_sql(expr: str, tokens: Iterable[str] = MISSING_TOKENS) -> str:
    tokens = list(tokens)
    if not tokens:
        return expr
    return f"(CASE WHEN {expr} IN ({literal_list(tokens)}) THEN NULL ELSE {expr} END)"


def missing_to_null(col: str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the value is exactly one of ``tokens``; otherwise unchanged.

    A NULL input stays NULL. Idempotent."""
    return column(missing_to_null_sql(ident(col), tokens))


def is_missing_token_sql(expr: str, tokens: Iterable[str] = MISSING_TOKENS) -> str:
    return f"coalesce({expr} IN ({literal_list(tokens)}), false)"


def is_missing_token(col: str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when a non-NULL value is one of the missing-value markers."""
    return column(is_missing_token_sql(ident(col), tokens))


def normalize_email_sql(expr: str) -> str:
    return f"lower({expr})"


def normalize_email(col: str) -> Column:
    """Unicode lower-casing of an e-mail; nothing trimmed, nothing validated."""
    return column(normalize_email_sql(ident(col)))


def null_unless_matches_sql(expr: str, pattern: str) -> str:
    return f"(CASE WHEN {expr} RLIKE {raw_pattern(pattern)} THEN {expr} END)"


def null_unless_matches(col: str, pattern: str) -> Column:
    """The value when the whole text matches ``pattern``; otherwise NULL (row kept)."""
    return column(null_unless_matches_sql(ident(col), pattern))


def clean_email_sql(expr: str) -> str:
    return null_unless_matches_sql(normalize_email_sql(expr), EMAIL_PATTERN)


def clean_email(col: str) -> Column:
    """Lower-case, then NULL unless the address has the accepted shape."""
    return column(clean_email_sql(ident(col)))


def strip_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {raw_pattern(r'\A\s+|\s+\z')}, '')"

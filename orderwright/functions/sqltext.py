"""Helpers for writing rule expressions as Spark SQL text.

Rules are composed as SQL expression text and turned into a ``Column`` once with
``F.expr``: a single parse in the JVM instead of hundreds of small calls from
Python, which keeps planning time flat however many rules a job applies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def raw_pattern(pattern: str) -> str:
    """A raw SQL string literal for a regular expression (backslashes kept)."""
    if "'" in pattern:
        raise ValueError("patterns must not contain a single quote")
    return f"r'{pattern}'"


def literal_list(values: Iterable[str]) -> str:
    return ", ".join(quote(v) for v in values)


def ident(name: str) -> str:
    """A column reference: a plain name is back-quoted, an expression kept as is."""
    if name.replace("_", "").isalnum():
        return f"`{name}`"
    return name


def column(sql: str) -> Column:
    return F.expr(sql)

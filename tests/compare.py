"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

FEEDS = ("cust_feed", "order_feed", "item_feed")


def duckdb_over(feed_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the feed tables of ``feed_dir`` as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_dir}/{name}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal("0.000001")))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(norm(v) for v in r) for r in rows)


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(v) for v in r) for r in cur.fetchall())


def differences(spark_result, duck_result, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the differences."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs reference {d_cols}"
    if s_rows == d_rows:
        return ""
    only_s = list((s_rows - d_rows).elements())
    only_d = list((d_rows - s_rows).elements())
    return (
        f"rows differ: spark {sum(s_rows.values())}, reference {sum(d_rows.values())}; "
        f"only in spark ({len(only_s)}): {sorted(only_s, key=repr)[:limit]}; "
        f"only in reference ({len(only_d)}): {sorted(only_d, key=repr)[:limit]}"
    )

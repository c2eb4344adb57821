"""Reference SQL (DuckDB dialect) of the staged feeds and the load.

Written independently of the Spark code, to test it: the feed tables are DuckDB
views named ``cust_feed``, ``order_feed`` and ``item_feed``. ``FEEDS_CTE`` defines

- ``c_staged``, ``o_staged``, ``i_staged``: every landed row, typed, with the
  delivered text in ``raw_*`` columns;
- ``c_records``, ``o_records``, ``i_records``: one row per landed record;
- ``ld_customers``, ``ld_orders``, ``ld_items``: the loaded tables.

Query SQL is ``FEEDS_CTE`` followed by a final ``SELECT``.
"""

from __future__ import annotations

from orderwright.functions.domain import ORDER_STATUSES
from orderwright.functions.numeric import FALSE_WORDS, TRUE_WORDS
from orderwright.functions.text import MISSING_TOKENS


def _list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _miss(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_list(MISSING_TOKENS)}) THEN NULL ELSE {x} END)"


_EMAIL = r"[a-z0-9._%+\-]+@[a-z0-9.\-]+\.[a-z]{2,}"


def _email(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(lower({x}), '{_EMAIL}') THEN lower({x}) END)"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _g(x: str, pattern: str, i: int) -> str:
    return f"regexp_extract({x}, '{pattern}', {i})"


def _two(part: str) -> str:
    return f"lpad(coalesce(nullif({part}, ''), '0'), 2, '0')"


def _utc(y, mo, d, h, mi, s, frac, zone) -> str:
    local = (
        f"try_strptime({y} || '-' || {_two(mo)} || '-' || {_two(d)} || ' ' || {_two(h)} || ':' || "
        f"{_two(mi)} || ':' || {_two(s)} || '.' || rpad(substr({frac}, 1, 6), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')"
    )
    offset = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END)"
    )
    return f"({local} - to_minutes({offset}))"


_TS_ISO = r"^(\d{4})[-/](\d{2})[-/](\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?$"
_TS_US = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$"
_SU_ISO = (
    r"^(\d{4})[-/](\d{2})[-/](\d{2})"
    r"(?:[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)
_SU_US = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$"


def _order_ts(x: str) -> str:
    iso = [_g(x, _TS_ISO, i) for i in range(1, 9)]
    us = [_g(x, _TS_US, i) for i in range(1, 7)]
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_TS_ISO}') AND substr({x}, 5, 1) = substr({x}, 8, 1) "
        f"THEN {_utc(*iso)} "
        f"WHEN regexp_full_match({x}, '{_TS_US}') "
        f"THEN {_utc(us[2], us[0], us[1], us[3], us[4], us[5], "''", "''")} END)"
    )


def _signup(x: str) -> str:
    t = _trim(x)
    iso = [_g(t, _SU_ISO, i) for i in range(1, 9)]
    us = [_g(t, _SU_US, i) for i in range(1, 9)]
    ts = (
        f"(CASE WHEN regexp_full_match({t}, '{_SU_ISO}') AND substr({t}, 5, 1) = substr({t}, 8, 1) "
        f"THEN {_utc(*iso)} "
        f"WHEN regexp_full_match({t}, '{_SU_US}') "
        f"THEN {_utc(us[2], us[0], us[1], us[3], us[4], us[5], us[6], us[7])} END)"
    )
    return f"CAST({ts} AS DATE)"


_MONEY = r"^\s*([+-]?\d+(?:\.\d{1,3})?)\d*\s*$"


def _money(x: str) -> str:
    r = f"round(TRY_CAST(regexp_extract({x}, '{_MONEY}', 1) AS DECIMAL(38,3)), 2)"
    return f"(CASE WHEN abs({r}) < 10000000000 THEN CAST({r} AS DECIMAL(12,2)) END)"


def _int(x: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '^\\s*([+-]?\\d+)\\s*$', 1) AS INTEGER)"


def _bool(x: str) -> str:
    w = f"lower({_trim(x)})"
    return f"(CASE WHEN {w} IN ({_list(TRUE_WORDS)}) THEN true WHEN {w} IN ({_list(FALSE_WORDS)}) THEN false END)"


STATUS_SQL = f"(CASE WHEN status IN ({_list(ORDER_STATUSES)}) THEN status ELSE 'unknown' END)"

FEEDS_CTE = f"""
WITH c_staged AS (
  SELECT TRY_CAST(customer_id AS INTEGER) AS customer_id,
         {_miss('email')} AS email,
         {_miss('full_name')} AS full_name,
         {_signup(_miss('signup_date'))} AS signup_date,
         {_miss('country_code')} AS country_code,
         {_bool(_miss('is_active'))} AS is_active,
         src_file, src_line, landed_at,
         customer_id AS raw_customer_id,
         {_miss('signup_date')} AS raw_signup_date,
         {_miss('is_active')} AS raw_is_active
  FROM cust_feed
),
o_staged AS (
  SELECT order_id,
         TRY_CAST(customer_id AS INTEGER) AS customer_id,
         {_order_ts('order_ts')} AS order_ts,
         status,
         {_money('total_amount')} AS total_amount,
         currency,
         src_file, src_line, landed_at,
         customer_id AS raw_customer_id,
         order_ts AS raw_order_ts,
         total_amount AS raw_total_amount
  FROM order_feed
),
i_staged AS (
  SELECT order_id, line_no,
         {_miss('sku')} AS sku,
         {_int(_miss('quantity'))} AS quantity,
         {_money(_miss('unit_price'))} AS unit_price,
         {_miss('category')} AS category,
         src_file, src_line, landed_at,
         {_miss('quantity')} AS raw_quantity,
         {_miss('unit_price')} AS raw_unit_price
  FROM item_feed
),
c_records AS (SELECT DISTINCT * FROM c_staged),
o_records AS (SELECT DISTINCT * FROM o_staged),
i_records AS (SELECT DISTINCT * FROM i_staged),
c_clean AS (SELECT * REPLACE ({_email('email')} AS email) FROM c_staged),
ld_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY src_file, src_line) AS rn FROM c_clean
  ) WHERE rn = 1
),
ld_orders AS (
  SELECT * REPLACE ({STATUS_SQL} AS status) FROM o_staged
  WHERE customer_id IN (SELECT customer_id FROM ld_customers)
),
ld_items AS (
  SELECT * REPLACE (abs(unit_price) AS unit_price) FROM i_staged
  WHERE order_id IN (SELECT order_id FROM ld_orders)
)
"""


def exact_mean_sql(total: str, count: str) -> str:
    """total / count rounded half away from zero to cents, in integer arithmetic."""
    cents = f"CAST({total} * 100 AS HUGEINT)"
    n = f"CAST({count} AS HUGEINT)"
    q = f"(CASE WHEN {cents} >= 0 THEN (2 * {cents} + {n}) // (2 * {n}) ELSE -((2 * (-{cents}) + {n}) // (2 * {n})) END)"
    return f"CAST(CAST({q} AS DECIMAL(22,0)) * 0.01 AS DECIMAL(22,2))"


def query(select: str) -> str:
    """A complete reference query: the feed CTEs, then ``select``."""
    return FEEDS_CTE + select

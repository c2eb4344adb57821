"""Cleaning rules on small hand-built values, including the awkward ones.

Every e-mail, date, amount and status below is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderwright.functions import (
    clean_email,
    missing_to_null,
    normalize_email,
    normalize_status,
    to_boolean,
    to_int,
    to_money,
    to_utc_date,
    to_utc_timestamp_mixed,
)


def apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_missing_tokens_exact_match(spark):
    values = ["", "NA", "N/A", "null", "None", " NA", "na", "ZA", None, "#N/A N/A", "-1.#QNAN"]
    assert apply(spark, missing_to_null, values) == [
        None, None, None, None, None, " NA", "na", "ZA", None, None, None
    ]


def test_missing_tokens_idempotent(spark):
    values = ["", "NA", "ZA", " NA", None]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    once = df.select(missing_to_null("x").alias("x"))
    twice = once.select(missing_to_null("x").alias("x"))
    assert once.collect() == twice.collect()


def test_lowercase_keeps_spaces(spark):
    assert apply(spark, normalize_email, [" Ab@X.COM\n", "ÁB@x.com", None]) == [" ab@x.com\n", "áb@x.com", None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("User@Example.COM", "user@example.com"),
        ("a@b.co", "a@b.co"),
        ("a@b.c", None),
        (" a@b.co", None),
        ("a@b.co\n", None),
        ("usér@b.co", None),
        ("nobody.example.com", None),
        ("first.last+tag_1%x-y@sub-domain.example.org", "first.last+tag_1%x-y@sub-domain.example.org"),
        ("", None),
        (None, None),
    ],
)
def test_email_shape(spark, text, expected):
    assert apply(spark, clean_email, [text]) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-01T08:12:00+02:00", dt.datetime(2024, 3, 1, 6, 12)),
        ("2024-03-01T08:12:00Z", dt.datetime(2024, 3, 1, 8, 12)),
        ("2024-03-01T08:12:00.123Z", dt.datetime(2024, 3, 1, 8, 12, 0, 123000)),
        ("2024-03-01 08:12:00", dt.datetime(2024, 3, 1, 8, 12)),
        ("2024/03/01 08:12:00", dt.datetime(2024, 3, 1, 8, 12)),
        ("3/5/2024 14:30", dt.datetime(2024, 3, 5, 14, 30)),
        ("12/31/2024 9:05:07", dt.datetime(2024, 12, 31, 9, 5, 7)),
        ("2024-01-01T01:00:00-05:30", dt.datetime(2024, 1, 1, 6, 30)),
        ("2024-03/01 08:12:00", None),
        ("2021-02-30 10:00:00", None),
        ("2024-03-01 24:00:00", None),
        ("12:30:00", None),
        ("junk", None),
        (" 2024-03-01 08:12:00", None),
        ("2024-03-01", None),
        (None, None),
    ],
)
def test_order_timestamps(spark, text, expected):
    assert apply(spark, to_utc_timestamp_mixed, [text]) == [expected]


def test_order_timestamps_ignore_session_zone(spark):
    values = ["2024-03-01T08:12:00+02:00", "2024-03-01 08:12:00", "3/5/2024 14:30"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    expr = to_utc_timestamp_mixed("x")
    def micros():
        return [r[0] for r in df.select(F.unix_micros(expr)).collect()]

    utc = micros()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert micros() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-05", dt.date(2024, 3, 5)),
        ("2024/03/05", dt.date(2024, 3, 5)),
        ("3/5/2024", dt.date(2024, 3, 5)),
        ("12/31/2021", dt.date(2021, 12, 31)),
        ("2024-03-05 14:00:00", dt.date(2024, 3, 5)),
        ("2021-06-01T01:00:00+02:00", dt.date(2021, 5, 31)),
        ("2021-06-01T23:30:00-02:00", dt.date(2021, 6, 2)),
        ("  2024-03-05 ", dt.date(2024, 3, 5)),
        ("2021-02-30", None),
        ("13/01/2021", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_signup_dates(spark, text, expected):
    assert apply(spark, to_utc_date, [text]) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("250.50", Decimal("250.50")),
        ("250", Decimal("250.00")),
        ("1.005", Decimal("1.01")),
        ("1.0049999", Decimal("1.00")),
        ("-1.005", Decimal("-1.01")),
        ("-19.99", Decimal("-19.99")),
        (" 12.5 ", Decimal("12.50")),
        ("+3.1", Decimal("3.10")),
        ("9999999999.994", Decimal("9999999999.99")),
        ("9999999999.995", None),
        ("10000000000", None),
        ("1.", None),
        (".5", None),
        ("1,5", None),
        ("", None),
        ("abc", None),
        (None, None),
    ],
)
def test_money(spark, text, expected):
    assert apply(spark, to_money, [text]) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [("1", 1), ("-3", -3), (" 7 ", 7), ("2.0", None), ("2147483648", None), ("", None), ("x", None), (None, None)],
)
def test_integer_text(spark, text, expected):
    assert apply(spark, to_int, [text]) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [("true", True), ("FALSE", False), (" Yes ", True), ("0", False), ("on", True), ("maybe", None), (None, None)],
)
def test_flags(spark, text, expected):
    assert apply(spark, to_boolean, [text]) == [expected]


def test_status_domain(spark):
    values = ["placed", "Shipped", " placed", "", None, "returned", "refunded"]
    assert apply(spark, normalize_status, values) == [
        "placed", "unknown", "unknown", "unknown", "unknown", "unknown", "refunded"
    ]

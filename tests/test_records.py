"""Copies of landed records: dropped where records are listed, counted once by the rules."""

from __future__ import annotations
from orderwright.operators.dedup import distinct_records

# Made-up rows for the test: one record landed twice, one without a line number twice.
ROWS = [("a.csv", 1, 10, "x"), ("a.csv", 1, 10, "x"), ("a.csv", 2, 10, None), ("b.csv", 1, None, "x"),
        ("b.csv", None, 11, "y"), ("b.csv", None, 11, "y"), ("b.csv", None, 12, "y")]
SCHEMA = "src_file string, src_line int, id long, text string"


def test_each_record_is_kept_once(spark):
    records = distinct_records(spark.createDataFrame(ROWS, SCHEMA))
    assert records.columns == ["src_file", "src_line", "id", "text"]
    assert sorted(map(tuple, records.collect()), key=str) == sorted(set(ROWS), key=str)

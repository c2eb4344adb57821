"""Deduplication: first-in-file-order survivors, distinct records, exact repeats."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwright.schema import RECORD_KEY


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = RECORD_KEY,
    keep_null_keys: bool = False,
) -> DataFrame:
    """Keep, per value of ``keys``, the row that comes first by ``order_by``.

    NULL keys form one group (so at most one row with a NULL key survives) unless
    ``keep_null_keys`` is set, in which case every such row is kept untouched.

    Planned as ``row_number() = 1`` over a window, which Spark turns into a
    per-partition top-1 before the shuffle and again after it: a hot key (all NULL
    emails, say) sends at most one row per map task across the network. Not
    ``dropDuplicates``, whose survivor is arbitrary.
    """
    keys, order_by = list(keys), list(order_by)
    if keep_null_keys:
        with_null = df.where(_any_null(keys))
        return keep_first(df.where(~_any_null(keys)), keys, order_by).unionByName(with_null)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        df.withColumn("_first", F.row_number().over(window))
        .where(F.col("_first") == 1)
        .drop("_first")
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per landed record (``src_file``, ``src_line``).

    Rows with the same record key are identical copies, so the distinct rows of any
    projection that keeps the record key are the records. The rows are dealt out by record,
    so a task holds the records of one shuffle partition, not those of a whole file split,
    however large the files' row groups are. There they are sorted once and copies, now next
    to each other, are dropped in passing: ``distinct`` would hold two hash tables of all the
    task's rows. Sorting starts with the line number, a plain comparison of integers."""
    missing = [k for k in RECORD_KEY if k not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record key; missing {missing}")
    first = [*reversed(RECORD_KEY)]
    return keep_first(df.repartition(*RECORD_KEY), first + [c for c in df.columns if c not in first], first)


def exact_duplicates(feed: DataFrame, table_name: str) -> DataFrame:
    """Records ingested more than once: rows identical in every column (NULLs equal),
    reported once per record with the number of identical rows as ``copies``."""
    counted = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"), *RECORD_KEY, "copies"
    )

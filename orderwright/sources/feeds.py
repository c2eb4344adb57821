"""Readers for the landed feed tables (Parquet, one table per feed)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderwright.schema import FEED_SCHEMAS


def feed_path(feed_dir: str, name: str) -> str:
    """Location of a landed feed table inside a feed folder."""
    return os.path.join(feed_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read one landed feed (``cust_feed``, ``order_feed`` or ``item_feed``) under its
    declared schema. Column pruning and filters reach the Parquet scan."""
    if name not in FEED_SCHEMAS:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEED_SCHEMAS)}")
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(feed_dir, name))


def read_cust_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_feed(spark, feed_dir, "cust_feed")


def read_order_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_feed(spark, feed_dir, "order_feed")


def read_item_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return read_feed(spark, feed_dir, "item_feed")

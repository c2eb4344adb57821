"""A load that bad or re-sent records do not stop.

Records that cannot be stored go to a quarantine table with the names of the columns at
fault. Of each key's remaining rows the last values are kept, in the first row's place. The
rest is the ordinary load. Every landed row is accounted for.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderwright.operators.conform import failed_columns_sql, stage_customers, stage_order_items, stage_orders
from orderwright.plans.load import Load, clean_customers, clean_order_items, clean_orders, table_columns
from orderwright.plans.warehouse import Warehouse, default_warehouse
from orderwright.schema import LANDING_COLUMNS, RECORD_KEY, TABLE_ORDER, TABLES
from orderwright.session import scratch_path
from orderwright.sources import read_cust_feed, read_item_feed, read_order_feed

_STAGES = {"customers": stage_customers, "orders": stage_orders, "order_items": stage_order_items}
_CHILDREN = {"orders": clean_orders, "order_items": clean_order_items}


def faults_sql(table: str) -> str:
    """SQL over a staged feed: the columns whose value cannot be stored or is required but
    missing. A missing status is no fault, as it is stored as 'unknown'."""
    required = [c for c in TABLES[table].required if c != "status"]
    missing = ", ".join(f"CASE WHEN `{c}` IS NULL THEN '{c}' END" for c in required)
    return f"array_union({failed_columns_sql(table)}, array_compact(array({missing})))"


def with_faults(feed: DataFrame, table: str) -> DataFrame:
    """Feed rows with ``faults``, the names of the columns that keep a row from being stored."""
    staged = _STAGES[table](feed, keep=["struct(*) AS landed"])
    return staged.selectExpr(f"{faults_sql(table)} AS faults", "landed").select("landed.*", "faults")


def accepted_staged(feed: DataFrame, table: str) -> DataFrame:
    """Feed rows that can be stored, typed as staged."""
    return _STAGES[table](feed).where(f"size({faults_sql(table)}) = 0")


def latest_values(feed: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per key: the values of its last row in file order, NULLs included, in the place
    of its first.

    Rows are dealt out by key before they are sorted into groups, so a task holds the rows of one
    shuffle partition, not those of a whole file split."""
    values = [c for c in feed.columns if c not in (*key, *LANDING_COLUMNS)]
    merged = feed.repartition(*key).groupBy(*key).agg(
        F.max_by(F.struct(*values), F.struct(*RECORD_KEY)).alias("last"),
        F.min(F.struct(*LANDING_COLUMNS)).alias("place"),
    )
    return merged.select(*key, "last.*", "place.*").select(*feed.columns)


def latest_staged(feed: DataFrame, table: str) -> DataFrame:
    """Typed feed rows that can be stored, one per key, with their place in the files."""
    spec = TABLES[table]
    return latest_values(accepted_staged(feed, table).select(*spec.columns, *LANDING_COLUMNS), spec.key)


def tolerant_load(feeds: dict[str, DataFrame], warehouse: Warehouse, quarantine_path: str) -> DataFrame:
    """Load the feeds (by table name) into ``warehouse``, overwriting its tables.

    Returns, per table, the rows landed, quarantined, merged into another row of their key,
    dropped as duplicates by e-mail or as orphans, and loaded. Quarantined records are
    written to one folder per table under ``quarantine_path``."""
    spark, version = warehouse.spark, warehouse.new_version()
    rows, folders, parent = [], {}, None
    for table in TABLE_ORDER:
        marked, seen = _observed(with_faults(feeds[table], table), faulty=F.count_if(F.size("faults") > 0))
        marked.where("size(faults) > 0").write.parquet(f"{quarantine_path}/{table}")
        latest, kept = _observed(latest_staged(feeds[table], table))
        path = scratch_path(spark, f"merged-{table}")
        latest.write.parquet(path)
        merged = spark.read.schema(latest.schema).parquet(path)
        # The parents are looked up as written, so no table is worked out again for the next.
        cleaned = clean_customers(merged) if parent is None else _CHILDREN[table](merged, parent)
        folder, loaded = warehouse.write_table(table_columns(cleaned, TABLES[table]), table, version)
        parent = spark.read.schema(TABLES[table].schema).parquet(f"{warehouse.root}/{folder}")
        folders[table] = [folder]
        landed, quarantined, keys = seen.get["rows"], seen.get["faulty"], kept.get["rows"]
        rows.append((table, landed, quarantined, landed - quarantined - keys, keys - loaded, loaded))
    warehouse.commit(folders)
    return spark.createDataFrame(
        rows, "table_name STRING, landed BIGINT, quarantined BIGINT, merged BIGINT, dropped BIGINT, loaded BIGINT"
    )


def _observed(df: DataFrame, **figures: Column) -> tuple[DataFrame, Observation]:
    """``df`` with its ``rows`` and the named figures, taken while it is written."""
    observation = Observation(f"load_{uuid.uuid4().hex[:8]}")
    return df.observe(observation, F.count(F.lit(1)).alias("rows"), *(c.alias(n) for n, c in figures.items())), observation


def read_feeds(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """The three landed feeds by the name of their table."""
    return {
        "customers": read_cust_feed(spark, feed_dir),
        "orders": read_order_feed(spark, feed_dir),
        "order_items": read_item_feed(spark, feed_dir),
    }


def planned_tolerant_load(feeds: dict[str, DataFrame]) -> Load:
    """What ``tolerant_load`` stores, as plans: nothing runs or is written. Jobs that only ask
    a question of the loaded rows start here."""
    return Load(*(feeds[t] for t in TABLE_ORDER), stages=tuple(partial(latest_staged, table=t) for t in TABLE_ORDER))


def load_with_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the three feeds into the default warehouse even when some records are bad or sent
    again, and account for every landed row."""
    return tolerant_load(read_feeds(spark, feed_dir), default_warehouse(spark), scratch_path(spark, "load-quarantine"))

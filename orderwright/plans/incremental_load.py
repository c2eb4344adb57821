"""Merging deliveries into the stored tables by key, instead of loading everything again.

After each delivery the tables equal what ``tolerant_load`` stores over all rows delivered so
far. That takes more than the stored rows: a customer who lost an e-mail to another one comes
back when the other changes theirs, and orders and lines wait for parents that land later. So
a merged table also keeps its waiting rows, beside the stored ones, with each key's place in
file order:

- ``stored=true`` holds the table's rows, ``stored=false`` those that wait;
- ``last`` is the record that a row's values came from, a customer's ``place`` their first one.

A merge cleans only the delivery and writes only rows that it brings or changes: those whose key
was merged before, rivals for an e-mail, and children of parents that came or went. Rows written
earlier stay where they are. The few that have a newer version are listed in ``replaced``, and
readers leave them out. To find them, only keys of the stored tables are moved, never whole rows,
so a merge's cost follows the delivery. Short lists are written before they are joined, because
Spark then knows that they are short. One commit switches all three tables over.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwright.functions import absolute, clean_email, normalize_status, utc_date
from orderwright.operators.constraints import key_text
from orderwright.plans.tolerant_load import accepted_staged, read_feeds
from orderwright.plans.warehouse import Warehouse, new_warehouse
from orderwright.schema import CUST_FEED_SCHEMA, RECORD_KEY, TABLE_ORDER, TABLES, TableSpec
from orderwright.session import path_exists

CHANGES = ("inserted", "updated", "deleted")
_REPORT = "table_name STRING, inserted BIGINT, updated BIGINT, deleted BIGINT, rows_after BIGINT"

_CLEAN = {
    "customers": ("email", clean_email),
    "orders": ("status", normalize_status),
    "order_items": ("unit_price", absolute),
}


def _state_schema(spec: TableSpec) -> T.StructType:
    record = T.StructType([CUST_FEED_SCHEMA[c] for c in RECORD_KEY])
    places = ("place", "last") if spec.parent is None else ("last",)
    return T.StructType([*spec.schema, *(T.StructField(p, record) for p in places), T.StructField("change", T.StringType())])


def delivered(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """A delivery's rows that can be stored, cleaned, each with its place in file order."""
    column, clean = _CLEAN[spec.name]
    rows = accepted_staged(feed, spec.name).withColumn(column, clean(column))
    places = [F.struct(*RECORD_KEY).alias(p) for p in ("place", "last") if p in _state_schema(spec).names]
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema), *places)


def latest_rows(old: DataFrame, delivery: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key of rows merged before and a delivery's rows.

    ``was`` is a key's row as stored before, NULL where it was not stored. Each key takes the
    values of its last record, NULLs included, and keeps the place of its first. Rows are dealt
    out by the first key column, so lines then meet their order without moving again."""
    key, values = list(spec.key), F.struct(*(c for c in spec.columns if c not in spec.key))
    old = old.withColumn("was", F.when(F.col("stored"), values)).drop("change", "merge", "stored")
    if "email" in spec.columns:
        old = old.withColumn("old_email", F.struct("email"))
    rows = old.unionByName(delivery, allowMissingColumns=True).repartition(key[0])
    kept = [F.min("place").alias("place")] if "place" in rows.columns else []
    kept += [F.any_value(c, F.lit(True)).alias(c) for c in ("was", "old_email") if c in rows.columns]
    latest = rows.groupBy(*key).agg(F.max_by(values, "last").alias("values"), F.max("last").alias("last"), *kept)
    return latest.select(*key, "values.*", *(c for c in latest.columns if c not in (*key, "values")))


def contest_emails(rest: DataFrame, changed: DataFrame) -> DataFrame:
    """Of each e-mail that a changed customer has or had, the ``winner``, first in file order,
    and the ``loser``, the one of ``rest`` (customers left alone) stored so far, if any.

    Customers without an e-mail count as one e-mail, so the contest is an aggregation, not a
    sort of each group. Changed customers have no ``merge``."""
    emails = changed.select("email").union(changed.where("old_email IS NOT NULL").select("old_email.email")).distinct()
    emails = emails.select(F.struct("email").alias("contested"))
    rivals = rest.select(F.struct("email").alias("contested"), "customer_id", "place", "merge", "stored")
    ours = changed.select(F.struct("email"), "customer_id", "place", F.lit(None).cast("int"), F.lit(False))
    who = F.struct("customer_id", "merge", "stored")
    found = rivals.join(emails, "contested", "left_semi").union(ours).groupBy("contested")
    return found.agg(F.min_by(who, "place").alias("winner"), F.max(F.when(F.col("stored"), who)).alias("loser")).drop("contested")


def with_change(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The next version's rows, each with what the delivery did to its stored row, if anything."""
    now = F.struct(*(c for c in spec.columns if c not in spec.key))
    change = (
        F.when(F.col("stored") & F.col("was").isNull(), "inserted")
        .when(~F.col("stored") & F.col("was").isNotNull(), "deleted")
        .when(F.col("stored") & ~now.eqNullSafe(F.col("was")), "updated")
    )
    return rows.select(*(c for c in _state_schema(spec).names if c != "change"), change.alias("change"), "stored")


class DeliveryMerge:
    """Merges deliveries into a warehouse that only such merges have filled, or that is empty."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def _merges(self) -> list[str]:
        """The versions merged so far."""
        last = self.warehouse.last_commit()
        if last is None or not any(last[t] for t in TABLE_ORDER) and last.merged is None:
            return []
        if last.merged is None or not last.merges:
            raise ValueError("the tables were not filled by merged deliveries; reset the warehouse first")
        return list(last.merges)

    def _folders(self, table: str, versions: Sequence[str], stored: bool) -> list[str]:
        folders = [f"{version}/{table}/stored={str(stored).lower()}" for version in versions]
        return [f for f in folders if path_exists(self.spark, f"{self.warehouse.root}/{f}")]

    def _rows(self, table: str, versions: Sequence[str], stored: bool) -> DataFrame:
        """A table's rows, stored or waiting ones, as of the last of ``versions``."""
        rows = self.warehouse.read_rows(table, self._folders(table, versions, stored), versions, _state_schema(TABLES[table]))
        return rows.withColumn("stored", F.lit(stored))

    def _written(self, df: DataFrame, folder: str) -> DataFrame:
        df.write.parquet(f"{self.warehouse.root}/{folder}")
        return self.spark.read.schema(df.schema).parquet(f"{self.warehouse.root}/{folder}")

    def _merge_customers(self, merges: list[str], version: str, delivery: DataFrame) -> DataFrame:
        """Customers that the delivery brings or changes, and those who win or lose an e-mail by it."""
        before = self._rows("customers", merges, True).union(self._rows("customers", merges, False))
        record = ["customer_id", "merge"]
        known = self._written(before.select(*record).join(delivery.select("customer_id"), "customer_id", "left_semi"), f"{version}/known")
        changed = latest_rows(before.join(known, record, "left_semi"), delivery, TABLES["customers"])
        changed = self._written(changed, f"{version}/changed_customers")
        contest = self._written(contest_emails(before.join(known, record, "left_anti"), changed), f"{version}/contest")
        won = contest.where("winner.merge IS NULL").select("winner.customer_id", F.lit(True).alias("won"))
        risen = contest.where("winner.merge IS NOT NULL AND NOT winner.stored").select("winner.customer_id", "winner.merge", F.lit(True).alias("now"))
        fallen = contest.where("loser.customer_id <> winner.customer_id").select("loser.customer_id", "loser.merge", F.lit(False).alias("now"))
        moved = self._written(risen.union(fallen), f"{version}/moved")
        self._written(known.union(moved.select(*record)), f"{version}/replaced/customers")
        values = F.struct(*(c for c in TABLES["customers"].columns if c != "customer_id"))
        others = before.join(moved, record).withColumn("was", F.when(F.col("stored"), values)).withColumn("stored", F.col("now"))
        ours = changed.join(won, "customer_id", "left").withColumn("stored", F.coalesce("won", F.lit(False)))
        return ours.unionByName(others, allowMissingColumns=True)

    def _merge_children(self, merges: list[str], version: str, delivery: DataFrame, spec: TableSpec) -> DataFrame:
        """Rows that the delivery brings or changes, and those whose parent came or went with it."""
        parent, reference = spec.parent
        stored, waiting = (self._rows(spec.name, merges, s) for s in (True, False))
        parents = self.spark.read.schema(_state_schema(TABLES[parent])).parquet(f"{self.warehouse.root}/{version}/{parent}")
        came = parents.where("change = 'inserted'").select(reference)
        went = self._written(parents.where("change = 'deleted'").select(reference), f"{version}/deleted_{parent}")
        record, key = [*spec.key, "merge"], list(spec.key)
        touched = (
            stored.union(waiting).select(*record).join(delivery.select(*key), key, "left_semi")
            .unionByName(waiting.join(came, reference, "left_semi").select(*record))
            .unionByName(stored.join(went, reference, "left_semi").select(*record))
        )
        replaced = self._written(touched.distinct(), f"{version}/replaced/{spec.name}")
        rows = latest_rows(stored.union(waiting).join(replaced, record, "left_semi"), delivery, spec)
        now = self._rows(parent, [*merges, version], True).select(reference, "stored")
        return rows.join(now, reference, "left").withColumn("stored", F.coalesce("stored", F.lit(False)))

    def merge(self, feeds: dict[str, DataFrame]) -> DataFrame:
        """Merge one delivery (landed feed rows by table name) and switch the tables over.

        Returns (table_name, inserted, updated, deleted, rows_after). The changed keys
        themselves are written too, see ``changed_keys``. A delivery merged again, or an
        empty one, changes nothing."""
        merges, version = self._merges(), self.warehouse.new_version()
        changes = []
        for table in TABLE_ORDER:
            spec, path = TABLES[table], f"{self.warehouse.root}/{version}/{table}"
            delivery = delivered(feeds[table], spec)
            if spec.parent is None:
                rows = self._merge_customers(merges, version, delivery)
            else:
                rows = self._merge_children(merges, version, delivery, spec)
            with_change(rows, spec).withColumn("merge", F.lit(len(merges) + 1)).write.partitionBy("stored").parquet(path)
            after = self.spark.read.schema(_state_schema(spec)).parquet(path).where("change IS NOT NULL")
            changes.append(after.select(F.lit(table).alias("table_name"), key_text(spec.key).alias("key_value"), "change"))
        changed = self._written(reduce(DataFrame.unionByName, changes), f"{version}/changed_keys")
        counts = {(r.table_name, r.change): r["count"] for r in changed.groupBy("table_name", "change").count().collect()}
        before = {r.table_name: r.rows_after for r in self._report(merges[-1]).collect()} if merges else {}
        report = []
        for table in TABLE_ORDER:
            inserted, updated, deleted = (counts.get((table, change), 0) for change in CHANGES)
            report.append((table, inserted, updated, deleted, before.get(table, 0) + inserted - deleted))
        self.spark.createDataFrame(report, _REPORT).coalesce(1).write.parquet(f"{self.warehouse.root}/{version}/report")
        self.warehouse.commit({t: self._folders(t, [*merges, version], True) for t in TABLE_ORDER}, merged=version)
        return self.spark.createDataFrame(report, _REPORT)

    def _report(self, version: str) -> DataFrame:
        return self.spark.read.schema(_REPORT).parquet(f"{self.warehouse.root}/{version}/report")

    def changed_keys(self, version: str) -> DataFrame:
        """(table_name, key_value, change) of every key that a merge inserted, updated or deleted."""
        schema = "table_name STRING, key_value STRING, change STRING"
        return self.spark.read.schema(schema).parquet(f"{self.warehouse.root}/{version}/changed_keys")


def half_year(landed_at: str = "landed_at") -> Column:
    """The first day of the UTC calendar half-year."""
    day = utc_date(landed_at)
    return F.make_date(F.year(day), F.when(F.month(day) > 6, 7).otherwise(1), F.lit(1))


def incremental_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge the landed feeds half-year by half-year, as deliveries, into a new warehouse; what
    each delivery did to each table."""
    feeds = read_feeds(spark, feed_dir)
    days = reduce(DataFrame.union, (f.select(half_year().alias("delivery")) for f in feeds.values())).distinct()
    merge, reports = DeliveryMerge(new_warehouse(spark)), []
    for (delivery,) in sorted(days.collect()):  # two a year
        rows = {table: feed.where(half_year() == F.lit(delivery)) for table, feed in feeds.items()}
        reports.append(merge.merge(rows).select(F.lit(delivery).alias("delivery"), "*"))
    none = spark.createDataFrame([], f"delivery DATE, {_REPORT}")
    return reduce(DataFrame.union, reports, none)

"""Structured Streaming version of the load.

Landing files of the three feeds arrive in folders, in landing order and in batches
of any size. Four checkpointed streams run over them:

- ``customers``: a stateful aggregation keyed by cleaned e-mail keeps the record
  that comes first in file order (all NULL e-mails form one key). Keys whose first
  record changed in a micro-batch go, in update mode, to an append-only change log;
  the current customers table is the latest change per key. A record that is earlier
  in file order but lands later therefore replaces the survivor, as in the batch load.
  State holds one record per e-mail, bounded by the number of customers.
- ``orders`` and ``order_items``: conformed rows are landed exactly once. Which of
  them are loaded depends on the *current* survivors (an order may land before its
  customer, a customer may later lose to an earlier record), so the tables are the
  landed rows semi-joined to the current parents when read: at any time they equal
  the batch load of everything landed so far.
- ``daily``: a stateful aggregation of landed orders per (UTC day, customer) keeps
  count and exact sum; daily metrics add up the partials of surviving customers, so
  a late order updates its own day and a removed customer's orders leave it.

Every sink is ``foreachBatch`` writing to a folder named by the micro-batch id with
overwrite, so a batch replayed after a failure replaces its own output: restarts
neither lose nor repeat rows. Progress lives in checkpoints under ``root``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from orderwright.functions import clean_email, normalize_status, utc_date
from orderwright.operators import views as V
from orderwright.operators.conform import stage_customers, stage_order_items, stage_orders
from orderwright.operators.orphans import keep_referenced
from orderwright.schema import CUSTOMERS, FEED_SCHEMAS, ORDER_ITEMS, ORDERS, TABLE_ORDER, TABLES

CUSTOMER_RECORD = ("src_file", "src_line", "customer_id", "email", "full_name", "signup_date",
                   "country_code", "is_active")


@dataclass(frozen=True)
class LandingFolders:
    """Where landing files of each feed arrive (Parquet files with the feed schema)."""

    cust_feed: str
    order_feed: str
    item_feed: str


def changes_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Per key (NULL-safe), the row of the highest micro-batch id."""
    window = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_latest", F.row_number().over(window)).where("_latest = 1").drop("_latest")


def first_customer_records(feed: DataFrame) -> DataFrame:
    """Per cleaned e-mail, the record that comes first in file order (a streaming
    aggregation when ``feed`` is a stream)."""
    customers = stage_customers(feed).withColumn("email", clean_email("email"))
    return customers.groupBy("email").agg(F.min(F.struct(*CUSTOMER_RECORD)).alias("first")).select("first.*")


def landed_orders(feed: DataFrame) -> DataFrame:
    """Typed orders with coerced statuses and their lineage."""
    orders = stage_orders(feed).withColumn("status", normalize_status("status"))
    return orders.select(*ORDERS.columns, "src_file", "src_line", "landed_at")


def landed_items(feed: DataFrame) -> DataFrame:
    """Typed lines with absolute prices and their lineage."""
    items = stage_order_items(feed).withColumn("unit_price", F.abs("unit_price"))
    return items.select(*ORDER_ITEMS.columns, "src_file", "src_line", "landed_at")


def daily_partials(feed: DataFrame) -> DataFrame:
    """Order count and exact revenue per (UTC day, customer)."""
    return stage_orders(feed).groupBy(utc_date("order_ts").alias("date"), "customer_id").agg(
        F.count(F.lit(1)).alias("orders_count"), F.sum("total_amount").alias("total_revenue")
    )


# Sink name -> (feed it reads, output mode), and the transformation it runs.
STREAMS = {
    "customers": ("cust_feed", "update"),
    "orders": ("order_feed", "append"),
    "order_items": ("item_feed", "append"),
    "daily": ("order_feed", "update"),
}
SINKS = {
    "customers": first_customer_records,
    "orders": landed_orders,
    "order_items": landed_items,
    "daily": daily_partials,
}


class StreamingLoad:
    """The streaming load of three landing folders, with its state under ``root``."""

    def __init__(self, spark: SparkSession, landing: LandingFolders, root: str):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")

    def _source(self, feed: str, max_files: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(FEED_SCHEMAS[feed])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", str(max_files))
        return reader.parquet(getattr(self.landing, feed))

    def _start(self, df: DataFrame, name: str, mode: str, trigger_once: bool) -> StreamingQuery:
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(changes_sink(f"{self.root}/{name}"))
            .option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
        )
        writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def start(
        self, trigger_once: bool = True, max_files: int | None = None, streams: Sequence[str] = tuple(STREAMS)
    ) -> list[StreamingQuery]:
        """Start the named streams, by default all four. With ``trigger_once`` they process
        what has landed (``max_files`` files per micro-batch) and stop."""
        return [
            self._start(SINKS[name](self._source(STREAMS[name][0], max_files)), name, STREAMS[name][1], trigger_once)
            for name in streams
        ]

    def run(self, max_files: int | None = None, streams: Sequence[str] = tuple(STREAMS)) -> None:
        """Process everything landed so far, then return."""
        for query in self.start(trigger_once=True, max_files=max_files, streams=streams):
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()

    def _read(self, name: str) -> DataFrame:
        """A sink's change log; before its first micro-batch, an empty one."""
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            feed = STREAMS[name][0]
            empty = self.spark.createDataFrame([], FEED_SCHEMAS[feed])
            return SINKS[name](empty).withColumn("batch_id", F.lit(0).cast("int")).limit(0)

    def customers(self) -> DataFrame:
        """Current customers: per e-mail the record first in file order."""
        current = _latest(self._read("customers"), ["email"])
        return current.select(*CUSTOMERS.columns)

    def orders(self, customers: DataFrame | None = None) -> DataFrame:
        """Current orders: landed orders of surviving customers (``customers``, if they are at hand)."""
        parents = self.customers() if customers is None else customers
        return keep_referenced(self._read("orders"), parents, "customer_id").select(*ORDERS.columns)

    def order_items(self, orders: DataFrame | None = None) -> DataFrame:
        """Current order lines: landed lines of current orders (``orders``, if they are at hand)."""
        parents = self.orders() if orders is None else orders
        return keep_referenced(self._read("order_items"), parents, "order_id").select(*ORDER_ITEMS.columns)

    def daily_metrics(self) -> DataFrame:
        """Daily metrics over the current orders, from the per-day-and-customer state."""
        partials = _latest(self._read("daily"), ["date", "customer_id"])
        kept = keep_referenced(partials, self.customers(), "customer_id")
        return kept.groupBy("date").agg(
            F.sum("orders_count").cast("bigint").alias("orders_count"),
            F.sum("total_revenue").cast(V.MONEY_SUM).alias("total_revenue"),
        ).select(
            "date", "orders_count", "total_revenue",
            V.exact_mean(F.col("total_revenue"), F.col("orders_count")).alias("average_order_value"),
        )

    def publish(self, warehouse, tables: Sequence[str] = TABLE_ORDER) -> None:
        """Write the current rows of the named tables, by default all three, into a
        ``Warehouse`` in place of its stored ones; all switch over together.

        Orders and lines are matched with their parents as just written, where those are among
        the named tables, so the current customers and orders are worked out once."""
        version = warehouse.new_version()
        folders: dict[str, list[str]] = {}
        written: dict[str, DataFrame] = {}
        for table in sorted(tables, key=TABLE_ORDER.index):
            parent = {"orders": "customers", "order_items": "orders"}.get(table)
            rows = getattr(self, table)(*([written[parent]] if parent in written else []))
            folder = warehouse.write_table(rows, table, version)[0]
            folders[table] = [folder]
            written[table] = self.spark.read.schema(TABLES[table].schema).parquet(f"{warehouse.root}/{folder}")
        warehouse.commit(folders)

    def invalid_order_items(self) -> DataFrame:
        """Invalid lines among the current order lines."""
        return V.dq_invalid_order_items(self.order_items())

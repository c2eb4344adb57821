"""Streams that watch for what does not happen: orders without their lines, lines without
their order, and orders whose status stays where it is.

Both keep only what may still matter. The clock is the landing time of what has arrived, so a
replay of the feeds gives the same alerts as the day itself, however it is cut into batches.
Progress and state live in checkpoints; a batch run again after a failure replaces its own
output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwright.functions import normalize_status
from orderwright.schema import FEED_SCHEMAS, RECORD_KEY
from orderwright.session import path_exists
from orderwright.streaming.load import LandingFolders, changes_sink

#: Statuses in which an order should not stay.
WAITING = ("placed", "processing")

_UNMATCHED = "table_name STRING, src_file STRING, src_line BIGINT, order_id BIGINT, landed_at TIMESTAMP"
_STAYS = "order_id BIGINT, status STRING, since TIMESTAMP, ongoing BOOLEAN, reported BOOLEAN, alert BOOLEAN, batch_id BIGINT"


def unmatched_records(orders: DataFrame, items: DataFrame, hours: int = 72) -> DataFrame:
    """Order and line records of which no counterpart landed within ``hours`` either way.

    A record comes out once both streams have brought one that landed later than that; until
    then the join's state holds it. A record without an order id matches nothing, and is its own
    key, so such records do not gather in one place.

    Watermarks count milliseconds, landing times microseconds. The join's clock therefore runs
    a thousand times slower, which makes its milliseconds the feeds' microseconds."""

    def side(feed: DataFrame, table: str) -> DataFrame:
        record = F.struct(F.lit(table).alias("table_name"), "src_file", "src_line", "order_id", "landed_at")
        own_key = F.concat_ws("|", F.lit(table), "src_file", "src_line")
        return feed.select(
            F.coalesce(F.col("order_id").cast("string"), own_key).alias(f"{table}_key"),
            F.timestamp_micros(F.unix_micros("landed_at") * 1000).alias(f"{table}_clock"),
            record.alias(table),
        ).withWatermark(f"{table}_clock", "1 millisecond")

    wait = f"INTERVAL {hours * 1000} HOURS"
    near = f"orders_key = order_items_key AND order_items_clock >= orders_clock - {wait} AND order_items_clock <= orders_clock + {wait}"
    joined = side(orders, "orders").join(side(items, "order_items"), F.expr(near), "full_outer")
    alone = joined.where("orders_clock IS NULL OR order_items_clock IS NULL")
    return alone.select(F.coalesce("orders", "order_items").alias("record")).select("record.*")


def follow_stays(known: DataFrame, records: DataFrame, days: int = 14) -> DataFrame:
    """What new order records and the time since change about the orders' stays in a status.

    ``known`` holds the stays in a waiting status that go on, one per order at most, and whether
    each is ``reported``; ``records`` are the new rows of the order feed. Comes out: every stay
    that begins, ends or is due now, with ``alert`` where it lasts for over ``days`` and was not
    reported before. Only another status ends a stay. An alert does not wait for the order's next
    record: the last landing time is the clock for all orders."""
    clock = F.lit(records.agg(F.max(F.unix_micros("landed_at"))).first()[0])
    entries = known.select("order_id", "status", F.col("since").alias("landed_at"), "reported").unionByName(
        records.select("order_id", normalize_status("status").alias("status"), "landed_at", *RECORD_KEY), allowMissingColumns=True
    )
    # A known stay has no record key and so comes first among entries of one instant.
    in_order = Window.partitionBy("order_id").orderBy("landed_at", *RECORD_KEY)
    begun = entries.withColumn("before", F.lag("status").over(in_order)).where("before IS NULL OR status <> before")
    stays = begun.withColumn("until", F.lead("landed_at").over(in_order)).where(F.col("status").isin(*WAITING))
    lasted = F.coalesce(F.unix_micros("until"), clock) - F.unix_micros("landed_at")
    due = F.coalesce(lasted > days * 86_400_000_000, F.lit(False))
    return (
        stays.withColumn("alert", due & ~F.coalesce("reported", F.lit(False)))
        .where("reported IS NULL OR until IS NOT NULL OR alert")
        .select("order_id", "status", F.col("landed_at").alias("since"), F.col("until").isNull().alias("ongoing"), due.alias("reported"), "alert")
    )


class LandingWatch:
    """Runs the watching streams over landing folders, with progress and alerts under ``root``."""

    def __init__(self, spark: SparkSession, landing: LandingFolders, root: str):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")

    def _source(self, feed: str) -> DataFrame:
        return self.spark.readStream.schema(FEED_SCHEMAS[feed]).parquet(getattr(self.landing, feed))

    def _catch_up(self, rows: DataFrame, name: str, sink: Callable[[DataFrame, int], None]) -> None:
        query = (
            rows.writeStream.outputMode("append")
            .foreachBatch(sink)
            .option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def catch_up_incomplete(self) -> None:
        """Process what has landed since the last run, for ``incomplete``."""
        alerts = unmatched_records(self._source("order_feed"), self._source("item_feed"))
        self._catch_up(alerts, "incomplete", changes_sink(f"{self.root}/incomplete"))

    def catch_up_stuck(self) -> None:
        """Process what has landed since the last run, for ``stuck``."""
        write = changes_sink(f"{self.root}/stuck")

        def follow(records: DataFrame, batch_id: int) -> None:
            write(follow_stays(self._waiting(batch_id), records), batch_id)

        self._catch_up(self._source("order_feed"), "stuck", follow)

    def _stays(self) -> DataFrame:
        """The log of stays: what each batch changed about them."""
        log = self.spark.read.schema(_STAYS)
        return log.parquet(f"{self.root}/stuck") if path_exists(self.spark, f"{self.root}/stuck") else self.spark.createDataFrame([], _STAYS)

    def _waiting(self, batch_id: int) -> DataFrame:
        """The stays that went on before a batch. An order's last change tells; a batch that ends
        one stay of an order and begins another has both, of which the ongoing one counts."""
        change = F.struct("batch_id", "ongoing", "since", "status", "reported")
        last = self._stays().where(F.col("batch_id") < batch_id).groupBy("order_id").agg(F.max(change).alias("last"))
        return last.where("last.ongoing").select("order_id", "last.*")

    def incomplete(self) -> DataFrame:
        """Reported records without a counterpart, each once although copies may have landed."""
        return self.spark.read.schema(_UNMATCHED).parquet(f"{self.root}/incomplete").drop("batch_id").distinct()

    def stuck(self) -> DataFrame:
        """Reported stays, also of orders that have moved on since."""
        return self._stays().where("alert").select("order_id", "status", "since")

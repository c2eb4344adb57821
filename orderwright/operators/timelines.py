"""Joins and groups along time: as-of, within an interval, and sessions.

A customer can place a large share of all orders, so no step here sorts all rows of one key in
a single task. Time is cut into spans, and the spans are part of the shuffle key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwright.functions import utc_date


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    since: str,
    details: Sequence[str],
    tie_order: Sequence[str] = (),
) -> DataFrame:
    """``facts`` with the ``details`` and ``since`` of the last version of their key that began at
    or before ``at``; NULLs where there was none yet.

    ``tie_order`` names version columns that decide between versions of one instant, the last
    one winning. Both sides are laid on one timeline and the last version seen is carried
    forward, within a key and UTC month. What a month starts with is its first version: the last
    one of the latest earlier month that has any."""
    month = F.trunc(utc_date("_at"), "MM")
    known = F.struct(*tie_order, since, *details)
    sides = facts.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*facts.columns).alias("_fact")).unionByName(
        versions.select(F.col(key).alias("_key"), F.col(since).alias("_at"), known.alias("_version")), allowMissingColumns=True
    )
    sides = sides.withColumn("_month", month)
    # One row per key and month, whatever the number of facts.
    months = sides.groupBy("_key", "_month").agg(
        F.max_by("_version", F.when(F.col("_version").isNotNull(), F.struct("_at", *(F.col(f"_version.{c}") for c in tie_order)))).alias("_last"),
        F.count("_fact").alias("_facts"),
    )
    earlier = Window.partitionBy("_key").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.withColumn("_version", F.last("_last", ignorenulls=True).over(earlier)).where("_facts > 0 AND _version IS NOT NULL")
    line = sides.withColumn("_rank", F.lit(1)).unionByName(
        carried.select("_key", "_month", "_version", F.lit(0).alias("_rank")), allowMissingColumns=True
    )
    # Carried versions come first, and versions before facts of the same instant.
    order = ["_rank", "_at", F.col("_fact").isNotNull(), *(F.col(f"_version.{c}") for c in tie_order)]
    so_far = Window.partitionBy("_key", "_month").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = line.withColumn("_known", F.last("_version", ignorenulls=True).over(so_far)).where("_fact IS NOT NULL")
    return found.select("_fact.*", *(F.col(f"_known.{c}") for c in (*details, since)))


def pairs_within(events: DataFrame, key: str, at: str, event_id: str, seconds: int) -> DataFrame:
    """Every two events of one key at most ``seconds`` apart, once, as the structs ``first`` and
    ``second``, by time and then by id.

    Time is cut into spans of that length. An event meets only events of its own span and the
    next one, so the join compares neighbours, not all events of a key."""
    micros = F.unix_micros(at)
    span = F.floor(micros / F.lit(seconds * 1_000_000)).cast("bigint")
    event = F.struct(*events.columns)
    first = events.select(F.col(key).alias("_key"), span.alias("_span"), event.alias("first"))
    second = events.select(F.col(key).alias("_key"), F.explode(F.array(span, span - 1)).alias("_span"), event.alias("second"))

    def field(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    apart = F.unix_micros(field("second", at)) - F.unix_micros(field("first", at))
    later = (apart > 0) | ((apart == 0) & (field("second", event_id) > field("first", event_id)))
    return first.join(second, ["_key", "_span"]).where(later & (apart <= seconds * 1_000_000)).select("first", "second")


def sessions(events: DataFrame, key: str, at: str, gap_hours: int, sums: dict[str, str]) -> DataFrame:
    """Groups of a key's events in which each follows the one before in less than ``gap_hours``
    hours, at least 24: ``session_start``, ``last_event``, ``events`` and the named ``sums``.

    Events of one UTC day are always in one session. They are added up first, so the window
    sees one row per key and day."""
    if gap_hours < 24:
        raise ValueError("gap_hours must be 24 or more")
    days = events.groupBy(key, utc_date(at).alias("_day")).agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_n"), *(F.sum(c).alias(f"_{n}") for n, c in sums.items())
    )
    in_order = Window.partitionBy(key).orderBy("_day")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    starts = F.coalesce((pause >= gap_hours * 3_600_000_000).cast("int"), F.lit(1))
    numbered = days.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_order))
    return numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("last_event"),
        F.sum("_n").alias("events"),
        *(F.sum(f"_{n}").alias(n) for n in sums),
    ).drop("_session")

"""Change-notification operators over ``file_events``-shaped DataFrames.

Notifications can repeat exactly, be redelivered later under the same ``event_id``, arrive out of
event-time order and mix the case of ``action``. Every operator first reduces them to one row per
event, valued by its earliest-received copy. All reductions are partial/final aggregations, so a
path that owns a large share of the rows (a camera overwriting one file) is pre-aggregated on the
map side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelstats.functions.paths import collection_of
from pixelstats.functions.time import micros_between, utc_date, whole_seconds_between

ACTIONS = ("created", "modified", "deleted")
EVENT_FIELDS = ("path", "action", "event_time", "size_bytes")


def first_copies(events: DataFrame) -> DataFrame:
    """One row per event_id from its earliest-received copy, with copy statistics.

    Columns: event_id, path, action (lower case), event_time, size_bytes, first_received_at,
    copies.
    """
    first = F.min_by(F.struct(*EVENT_FIELDS), F.col("received_at"))
    return (
        events.groupBy("event_id")
        .agg(
            first.alias("e"),
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(
            "event_id",
            "e.path",
            F.lower("e.action").alias("action"),
            "e.event_time",
            "e.size_bytes",
            "first_received_at",
            "copies",
        )
    )


def latest_order() -> Column:
    """Order key of a path's events: greatest event_time, then received_at, then event_id."""
    return F.struct("event_time", "first_received_at", "event_id")


def path_states(events: DataFrame) -> DataFrame:
    """Per path: its latest event (action, event_time, size_bytes) and n_events, deletes included."""
    latest = F.max_by(F.struct("action", "event_time", "size_bytes"), latest_order())
    return events.groupBy("path").agg(
        latest.alias("latest"), F.count(F.lit(1)).alias("n_events")
    ).select(
        "path",
        F.col("latest.action").alias("last_action"),
        F.col("latest.event_time").alias("last_event_time"),
        F.col("latest.size_bytes").alias("size_bytes"),
        "n_events",
    )


def live_files(states: DataFrame) -> DataFrame:
    """Paths whose latest event is not a delete."""
    return states.where(F.col("last_action") != "deleted")


def current_file_set(events: DataFrame) -> DataFrame:
    """Live paths with last_action, last_event_time, size_bytes and n_events."""
    return live_files(path_states(first_copies(events)))


def corpus_as_of(events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Live paths at ``as_of``, counting only events that happened by then."""
    by_then = first_copies(events).where(F.col("event_time") <= F.lit(as_of).cast("timestamp_ntz"))
    return live_files(path_states(by_then)).select("path", "last_event_time", "size_bytes")


def late_events(events: DataFrame, max_delay_seconds: int = 600) -> DataFrame:
    """Events first received more than ``max_delay_seconds`` after they happened."""
    delay_us = micros_between("event_time", "first_received_at")
    return (
        first_copies(events)
        .where(delay_us > F.lit(max_delay_seconds * 1_000_000))
        .select(
            "event_id",
            "path",
            "event_time",
            F.col("first_received_at").alias("received_at"),
            whole_seconds_between("event_time", "first_received_at").alias("delay_seconds"),
        )
    )


def busiest_paths(events: DataFrame, k: int = 10) -> DataFrame:
    """The k paths with most distinct events, ties by path, with first and last event times."""
    per_path = first_copies(events).groupBy("path").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    order = [F.col("changes").desc(), F.col("path").asc()]
    top = per_path.orderBy(*order).limit(max(k, 0))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "path",
        "changes",
        "first_event",
        "last_event",
    )


def short_lived_uploads(events: DataFrame) -> DataFrame:
    """Paths created and later deleted, with lifetime and the number of events in between."""
    ev = first_copies(events).select("event_id", "path", "action", "event_time")
    created = (
        ev.where(F.col("action") == "created")
        .groupBy("path")
        .agg(F.min("event_time").alias("created_at"))
    )
    with_created = ev.join(created, "path")
    deleted = (
        with_created.where(
            (F.col("action") == "deleted") & (F.col("event_time") > F.col("created_at"))
        )
        .groupBy("path", "created_at")
        .agg(F.min("event_time").alias("deleted_at"))
    )
    span = with_created.join(deleted, ["path", "created_at"]).where(
        F.col("event_time").between(F.col("created_at"), F.col("deleted_at"))
    )
    return span.groupBy("path", "created_at", "deleted_at").agg(
        F.count(F.lit(1)).alias("changes")
    ).select(
        "path",
        "created_at",
        "deleted_at",
        whole_seconds_between("created_at", "deleted_at").alias("lifetime_seconds"),
        "changes",
    )


def daily_collection_activity(events: DataFrame) -> DataFrame:
    """Per collection and UTC day: created, modified and deleted counts and bytes written."""
    ev = first_copies(events).withColumn("collection", collection_of("path"))
    ev = ev.where(F.col("collection").isNotNull())
    written = F.when(F.col("action").isin("created", "modified"), F.col("size_bytes"))
    return ev.groupBy("collection", utc_date("event_time").alias("day")).agg(
        *[F.count(F.when(F.col("action") == a, 1)).alias(a) for a in ACTIONS],
        F.coalesce(F.sum(written), F.lit(0)).cast("bigint").alias("bytes_written"),
    )


def changes_per_hour(events: DataFrame) -> DataFrame:
    """Distinct events and paths per one-hour event-time window and action."""
    return changes_per_hour_of(first_copies(events))


def changes_per_hour_of(ev: DataFrame) -> DataFrame:
    """:func:`changes_per_hour` over events already reduced to one row each."""
    return (
        ev.groupBy(F.window("event_time", "1 hour").alias("w"), "action")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("path").alias("paths"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "action",
            "events",
            "paths",
        )
    )


def reconcile_listing(events: DataFrame, listing_paths: DataFrame) -> DataFrame:
    """Paths listed but not live, or live but not listed, with the latest action if any."""
    states = path_states(first_copies(events)).select(
        "path", F.col("last_action"), (F.col("last_action") != "deleted").alias("live")
    )
    listed = listing_paths.select("path", F.lit(True).alias("in_listing"))
    both = listed.join(states, "path", "full_outer")
    in_listing = F.coalesce(F.col("in_listing"), F.lit(False))
    live = F.coalesce(F.col("live"), F.lit(False))
    return both.where(in_listing != live).select(
        "path", in_listing.alias("in_listing"), live.alias("live"), "last_action"
    )


def storage_history(events: DataFrame) -> DataFrame:
    """Live files and bytes of each collection at the end of every UTC day with changes.

    Each path's last state of a day is compared with its state before, and the differences are summed
    up by day, so the history is built in one pass. What is put in order is small: one row per path
    and day, then one per collection and day.
    """
    daily = (
        first_copies(events)
        .withColumn("collection", collection_of("path"))
        .where(F.col("collection").isNotNull())
        .groupBy("collection", "path", utc_date("event_time").alias("day"))
        .agg(F.max_by(F.struct("action", "size_bytes"), latest_order()).alias("last"))
    )
    live = (F.col("last.action") != "deleted").cast("bigint")
    size = F.when(live == 1, F.coalesce("last.size_bytes", F.lit(0))).otherwise(F.lit(0))
    states = daily.select("collection", "path", "day", live.alias("files"), size.alias("bytes"))
    before = Window.partitionBy("collection", "path").orderBy("day")
    changes = states.select("collection", "day", *[
        (F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in ("files", "bytes")])
    by_day = changes.groupBy("collection", "day").agg(
        F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    so_far = Window.partitionBy("collection").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return by_day.select("collection", "day", F.sum("files").over(so_far).alias("live_files"),
                         F.sum("bytes").over(so_far).alias("live_bytes"))

"""Upload sessions: runs of a collection's uploads with less than a given gap between them.

Time is cut into slots one gap long. Uploads in the same slot are always in the same session, so a
micro-batch only recounts the slots that it touches, and sessions are put together from slots. A
late upload thereby extends or joins sessions, however old they are. Sessions of the collections
that a batch touches replace the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelstats.functions.paths import collection_of
from pixelstats.functions.time import micros_between
from pixelstats.operators import events as ev
from pixelstats.streaming import changelog
from pixelstats.streaming.events import event_stream

EVENTS_TABLE = "session_events"
SLOTS_TABLE = "upload_slots"
SESSIONS_TABLE = "upload_sessions"
SESSION_COLUMNS = ("collection", "started_at", "ended_at", "uploads", "files", "bytes_written")


def _uploads(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Created and modified files of the collections, with the slot of their time."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "event_time")
    return events.select(
        "event_id", "path", "event_time", "size_bytes", collection_of("path").alias("collection"),
        F.floor(micros / F.lit(gap_seconds * 1_000_000)).cast("long").alias("slot"), "action",
    ).where(F.col("action").isin("created", "modified") & F.col("collection").isNotNull())


def slots(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Uploads of each collection, slot and path: how many, their bytes, the first and the last."""
    return _uploads(events, gap_seconds).groupBy("collection", "slot", "path").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.sum(F.coalesce("size_bytes", F.lit(0))).alias("bytes"),
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))


def sessions(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Put sessions together from the slots of whole collections.

    Only one row per collection and slot is put in order; paths are counted by session afterwards.
    """
    times = slots.groupBy("collection", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("collection").orderBy("slot")
    before = F.lag("last").over(order)
    starts = before.isNull() | (micros_between(before, "first") >= gap_seconds * 1_000_000)
    numbered = times.withColumn("starts", starts.cast("int")).withColumn(
        "session", F.sum("starts").over(order)).select("collection", "slot", "session")
    by_path = slots.join(numbered, ["collection", "slot"]).groupBy(
        "collection", "session", "path").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("uploads").alias("uploads"), F.sum("bytes").alias("bytes"))
    return by_path.groupBy("collection", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("uploads").alias("uploads"), F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes_written")).select(*SESSION_COLUMNS)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output: str,
                gap_seconds: int) -> None:
    """Store the events of a micro-batch, recount the slots they touch, and renew the sessions."""
    events, slot_table = f"{output}/{EVENTS_TABLE}", f"{output}/{SLOTS_TABLE}"
    changelog.write_batch(batch.withColumn("event_date", F.to_date("event_time")), batch_id, events,
                          deleted=False, partition_by=("event_date",))
    written = spark.read.parquet(f"{events}/{changelog.BATCH}={batch_id}")
    touched = _uploads(written, gap_seconds).select("collection", "slot").distinct()
    # A slot can reach into the next day. The dates are few, and spare reading all other days.
    ends = [F.date_add(F.to_date("event_time"), i) for i in (-1, 0, 1)]
    dates = [r[0] for r in written.select(F.explode(F.array(*ends))).distinct().collect()]
    known = spark.read.parquet(events).where(
        F.col("event_date").isin(dates) & (F.col(changelog.BATCH) <= batch_id))
    current = known.groupBy("event_id").agg(F.max_by(
        F.struct("path", "action", "event_time", "size_bytes"), changelog.BATCH).alias("e")
    ).select("event_id", "e.*")
    changelog.write_batch(
        slots(current, gap_seconds).join(touched, ["collection", "slot"], "left_semi"),
        batch_id, slot_table, deleted=False)
    every = changelog.read_current_groups(spark, slot_table, ["collection", "slot"])
    own = every.join(touched.select("collection").distinct(), "collection", "left_semi")
    changelog.write_batch(sessions(own, gap_seconds), batch_id, f"{output}/{SESSIONS_TABLE}",
                          deleted=False)


def run_upload_sessions(spark: SparkSession, source: str, output: str, checkpoint: str,
                        gap_seconds: int = 1800, files_per_trigger: int = 16) -> None:
    """Take in all notifications that have arrived (availableNow); rerun to resume after a stop.

    Repeated notifications count once, valued by the copy received first; copies of an event are
    taken to agree on its path and time. Every run on the same output must use the same gap, at most
    one day.
    """
    query = (
        ev.first_copies(event_stream(spark, source, files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, batch_id, output,
                                                          gap_seconds))
        .option("checkpointLocation", f"{checkpoint}/sessions")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_sessions(spark: SparkSession, output: str) -> DataFrame:
    """The sessions as the last batch left them."""
    return changelog.read_current_groups(
        spark, f"{output}/{SESSIONS_TABLE}", ["collection"]).select(*SESSION_COLUMNS)

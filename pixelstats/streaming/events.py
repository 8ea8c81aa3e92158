"""Streaming ingest of change notifications.

The source is the notification table read as a file stream with its declared schema. Duplicate
and redelivered notifications are collapsed by a streaming aggregation keyed by ``event_id``
whose state lives in the query's checkpoint, so a restarted query resumes with every event it
has already seen. Each micro-batch's updated events go to a keyed changelog table
(:mod:`pixelstats.streaming.changelog`), and the current-state views are computed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pixelstats.operators import events as ev
from pixelstats.streaming import changelog

FILE_EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), False),
        StructField("path", StringType(), False),
        StructField("action", StringType(), False),
        StructField("event_time", TimestampNTZType(), False),
        StructField("received_at", TimestampNTZType(), False),
        StructField("size_bytes", LongType(), True),
    ]
)

EVENTS_TABLE = "events"
PATHS_TABLE = "paths"
QUARANTINE_TABLE = "quarantine"


def event_stream(spark: SparkSession, source: str, files_per_trigger: int = 16) -> DataFrame:
    """Notifications as a stream, with the declared schema enforced on read.

    ``source`` is a folder that receives Parquet files, or one Parquet file, which is then
    streamed as the only matching file of its folder.
    """
    reader = (
        spark.readStream.schema(FILE_EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
    )
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(path):
        folder = path.getParent().toString()
        return reader.option("pathGlobFilter", path.getName()).parquet(folder)
    return reader.parquet(source)


def malformed_reason():
    """Why a notification is malformed, or null when it is well formed."""
    action = F.lower("action")
    return (
        F.when(F.col("event_id").isNull(), F.lit("missing event_id"))
        .when(F.col("path").isNull() | (F.col("path") == ""), F.lit("empty path"))
        .when(F.col("action").isNull() | ~action.isin(*ev.ACTIONS), F.lit("unknown action"))
        .when(F.col("event_time").isNull(), F.lit("missing event_time"))
        .when(F.col("received_at").isNull(), F.lit("missing received_at"))
        .when(F.col("size_bytes") < 0, F.lit("negative size_bytes"))
    )


def run_event_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    well_formed_only: bool = True,
) -> None:
    """Run the ingest until the source is drained (availableNow); safe to rerun after a stop.

    Writes ``<output>/events`` (keyed changelog of deduplicated events, partitioned by batch and
    event date) and, with ``well_formed_only``, ``<output>/quarantine`` (malformed rows with a
    reason, kept out of the events). Without it every row takes part in deduplication.
    """
    raw = event_stream(spark, source)
    reason = malformed_reason()
    queries = []
    if well_formed_only:
        bad = raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
        queries.append(
            bad.writeStream.format("parquet")
            .option("path", f"{output}/{QUARANTINE_TABLE}")
            .option("checkpointLocation", f"{checkpoint}/quarantine")
            .trigger(availableNow=True)
            .start()
        )
    good = raw.where(reason.isNull()) if well_formed_only else raw
    queries.append(
        ev.first_copies(good)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: apply_event_batch(spark, batch, batch_id, output))
        .option("checkpointLocation", f"{checkpoint}/events")
        .trigger(availableNow=True)
        .start()
    )
    for q in queries:
        q.awaitTermination()


PATH_ORDER = ("last_event_time", "last_received_at", "last_event_id")


def path_states(events: DataFrame) -> DataFrame:
    """Per path its latest event (by event time, then arrival, then id) and how many it has."""
    return events.groupBy("path").agg(
        F.max_by(
            F.struct(
                F.col("action").alias("last_action"),
                F.col("event_time").alias("last_event_time"),
                F.col("first_received_at").alias("last_received_at"),
                F.col("event_id").alias("last_event_id"),
                "size_bytes",
            ),
            ev.latest_order(),
        ).alias("s"),
        F.count(F.lit(1)).alias("n_events"),
    ).select("path", "s.*", "n_events")


def apply_event_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output: str):
    """Merge one micro-batch of updated events into the event, path and hourly tables.

    The batch holds every event whose aggregate changed: new events and later copies of known
    ones. Only an event with several copies can be known, so earlier batches are searched for those
    alone. Paths with new events merge their previous state with them. A copy that was received
    earlier than those known revises its event; the paths it names before and after are then worked
    out again from all their events. Returns the new path states of this batch, in which a path that
    has lost all its events is marked as deleted.
    """
    events_table = f"{output}/{EVENTS_TABLE}"
    paths_table = f"{output}/{PATHS_TABLE}"
    dated = batch.withColumn("event_date", F.to_date("event_time"))
    changelog.write_batch(dated, batch_id, events_table, deleted=False,
                          partition_by=("event_date",))
    # Continue from the written batch, so the stateful input is evaluated only once.
    written = spark.read.parquet(f"{events_table}/{changelog.BATCH}={batch_id}")
    fields = ("path", "action", "event_time", "size_bytes", "first_received_at")
    repeated = written.where(F.col("copies") > 1).select("event_id")
    new, revised = written, None
    if batch_id > 0 and not repeated.isEmpty():
        known = changelog.read_current(
            spark, events_table, ["event_id"], before=batch_id, only=repeated
        ).select("event_id", F.struct(*fields).alias("old"))
        new = written.join(known, "event_id", "left_anti")
        revised = written.join(known, "event_id").where(
            ~F.struct(*fields).eqNullSafe(F.col("old")))
        revised = None if revised.isEmpty() else revised
    _write_hourly_changes(new, revised, batch_id, output)
    delta = path_states(new)
    merged = delta
    if changelog.has_rows(spark, paths_table):
        previous = changelog.read_current(
            spark, paths_table, ["path"], before=batch_id, only=delta.select("path"))
        both = delta.unionByName(previous.select(*delta.columns))
        merged = both.groupBy("path").agg(
            F.max_by(
                F.struct("last_action", *PATH_ORDER, "size_bytes"),
                F.struct(*PATH_ORDER),
            ).alias("s"),
            F.sum("n_events").alias("n_events"),
        ).select("path", "s.*", "n_events")
    merged = merged.withColumn(changelog.DELETED, F.lit(False))
    if revised is not None:
        paths = revised.select("path").union(revised.select("old.path")).distinct()
        events = changelog.read_current(spark, events_table, ["event_id"], before=batch_id + 1)
        again = path_states(events.join(paths, "path", "left_semi"))
        states = paths.join(again, "path", "left").withColumn(
            changelog.DELETED, F.col("n_events").isNull()).withColumn(
            "last_action", F.coalesce("last_action", F.lit("deleted")))
        merged = merged.join(paths, "path", "left_anti").unionByName(states)
    changelog.write_batch(merged, batch_id, paths_table)
    return spark.read.parquet(f"{paths_table}/{changelog.BATCH}={batch_id}")


def current_paths(spark: SparkSession, output: str) -> DataFrame:
    """Every path's state after the last batch: latest event, its order key and n_events."""
    return changelog.read_current(spark, f"{output}/{PATHS_TABLE}", ["path"])


def current_events(spark: SparkSession, output: str) -> DataFrame:
    """Deduplicated events as the ingest last left them: one row per event_id."""
    table = f"{output}/{EVENTS_TABLE}"
    if not changelog.has_rows(spark, table):
        return spark.createDataFrame([], _EVENT_ROW_SCHEMA)
    return changelog.read_current(spark, table, ["event_id"]).select(*_EVENT_ROW_SCHEMA.names)


_EVENT_ROW_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("path", StringType()),
        StructField("action", StringType()),
        StructField("event_time", TimestampNTZType()),
        StructField("size_bytes", LongType()),
        StructField("first_received_at", TimestampNTZType()),
        StructField("copies", LongType()),
    ]
)


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/{QUARANTINE_TABLE}")


HOURLY_TABLE = "changes_per_hour"


def _write_hourly_changes(
    new: DataFrame, revised: DataFrame | None, batch_id: int, output: str
) -> None:
    """Add a batch to the counts by UTC hour of event time, action and path.

    New events count 1. A revised one counts 1 where it is now and -1 where it was. A batch adds one
    row for each hour, action and path it changes, so no row holds all the paths of an hour.
    """
    hour = F.window("event_time", "1 hour")["start"].alias("window_start")
    changes = new.select("event_time", "action", "path", F.lit(1).alias("n"))
    if revised is not None:
        changes = changes.union(
            revised.select("event_time", "action", "path", F.lit(1))).union(
            revised.select("old.event_time", "old.action", "old.path", F.lit(-1)))
    counts = changes.groupBy(hour, "action", "path").agg(F.sum("n").alias("events"))
    changelog.write_batch(counts, batch_id, f"{output}/{HOURLY_TABLE}", deleted=False)


def hourly_changes(spark: SparkSession, output: str) -> DataFrame:
    """Events and distinct paths by hour and action, as :func:`run_event_ingest` last left them.

    An event that arrives late still counts in the hour in which it happened.
    """
    by_path = spark.read.parquet(f"{output}/{HOURLY_TABLE}").groupBy(
        "window_start", "action", "path").agg(F.sum("events").alias("events"))
    return by_path.where(F.col("events") > 0).groupBy("window_start", "action").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("paths")
    ).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "action", "events", "paths",
    )

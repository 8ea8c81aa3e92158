"""Streaming jobs over ``file_events``: each drains the notification stream (availableNow) into
tables under an output folder, with its checkpoint beside them, and returns the resulting view.

Rerunning with the same output and checkpoint folders resumes where the last run stopped; the
state store holds every event id seen, so a replayed or resumed batch never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelstats.operators import coverage as cov
from pixelstats.operators import events as ev
from pixelstats.session import new_scratch_folder
from pixelstats.sources.tables import FILE_EVENTS, table_path
from pixelstats.streaming.events import current_events, run_event_ingest


def _folders(spark: SparkSession, output: str | None, checkpoint: str | None, purpose: str):
    out = output or new_scratch_folder(spark, purpose)
    return out, checkpoint or f"{out}/_checkpoint"


def deduplicated_events(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    well_formed_only: bool = False,
) -> DataFrame:
    out, ckpt = _folders(spark, output, checkpoint, "events")
    run_event_ingest(spark, table_path(tables_dir, FILE_EVENTS), out, ckpt, well_formed_only)
    return current_events(spark, out)


def dedupe_file_events(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """One row per event_id from its earliest-received copy, with copies and first arrival."""
    return deduplicated_events(spark, tables_dir, output, checkpoint)


def current_file_set(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Live files and their latest change, from the per-path state the stream maintains."""
    from pixelstats.streaming.events import current_paths

    out, ckpt = _folders(spark, output, checkpoint, "events")
    run_event_ingest(spark, table_path(tables_dir, FILE_EVENTS), out, ckpt, False)
    return current_paths(spark, out).where(F.col("last_action") != "deleted").select(
        "path", "last_action", "last_event_time", "size_bytes", "n_events"
    )


def file_changes_per_hour(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Distinct events and paths per event-time hour and action; late events land in their hour."""
    from pixelstats.streaming.events import hourly_changes

    out, ckpt = _folders(spark, output, checkpoint, "events")
    run_event_ingest(spark, table_path(tables_dir, FILE_EVENTS), out, ckpt, False)
    return hourly_changes(spark, out)


def upload_sessions(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None,
    gap_seconds: int = 1800,
) -> DataFrame:
    """When each collection's uploads began and were complete, and how much they brought."""
    from pixelstats.streaming.sessions import current_sessions, run_upload_sessions

    out, ckpt = _folders(spark, output, checkpoint, "sessions")
    run_upload_sessions(spark, table_path(tables_dir, FILE_EVENTS), out, ckpt, gap_seconds)
    return current_sessions(spark, out)


def ingest_file_events(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Clean event table: well-formed rows only, one per event_id, earliest received_at."""
    events = deduplicated_events(spark, tables_dir, output, checkpoint, well_formed_only=True)
    return events.select(
        "event_id",
        "path",
        "action",
        "event_time",
        "size_bytes",
        F.col("first_received_at").alias("received_at"),
    )


# Reference SQL (DuckDB dialect) for the final state of the streaming jobs.
INGESTED_EVENTS_SQL = """
SELECT event_id, path, lower(action) AS action, event_time, size_bytes, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn
    FROM file_events
    WHERE path <> '' AND lower(action) IN ('created', 'modified', 'deleted')
      AND (size_bytes IS NULL OR size_bytes >= 0)
) WHERE rn = 1
"""


def _incremental(spark: SparkSession, tables_dir: str, output: str | None, checkpoint: str | None):
    from pixelstats.sources.tables import read_table
    from pixelstats.streaming.colours import run_incremental_analysis

    out, ckpt = _folders(spark, output, checkpoint, "incremental")
    listing = read_table(spark, tables_dir, "image_files")
    run_incremental_analysis(spark, table_path(tables_dir, FILE_EVENTS), listing, out, ckpt)
    return out


def incremental_colour_analysis(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Coverage of the live corpus kept current under file changes; the final coverage table."""
    from pixelstats.streaming.colours import current_global

    return current_global(spark, _incremental(spark, tables_dir, output, checkpoint))


def stream_detailed_colours_upsert(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """detailed_colours of the live corpus, maintained by per-batch upserts keyed by path."""
    from pixelstats.functions.colour import hex_colour, rgb_label
    from pixelstats.streaming.colours import current_detailed

    rows = current_detailed(spark, _incremental(spark, tables_dir, output, checkpoint))
    return rows.select(
        "image_path", hex_colour("colour").alias("hex_colour"), rgb_label("colour").alias("rgb"),
        "pixel_count",
    )


def stream_corpus_coverage_by_hour(
    spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Hour by hour, the live corpus's pixels and the coverage of its final top colour.

    From the deduplicated event stream each path's liveness at the end of every hour with events
    is compared with the previous such hour; changes are signed +1/-1 at their hour. The
    path's pixel total and its pixels of the top colour, from one histogram pass over the
    listing, turn these into per-hour deltas whose running sums give the series. Only hours in
    which some path changed liveness get a row.
    """
    from pyspark.sql import Window

    from pixelstats.functions.colour import hex_colour
    from pixelstats.operators.histogram import colour_histogram
    from pixelstats.sources.corpus import corpus_files
    from pixelstats.sources.tables import read_table

    events = deduplicated_events(spark, tables_dir, output, checkpoint)
    # A path's state at the end of each hour with events: a partial/final aggregation, so a path
    # that changes thousands of times an hour still yields one row per hour.
    hourly = events.groupBy("path", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.max_by(F.col("action") != "deleted",
                 F.struct("event_time", "first_received_at", "event_id")).alias("live")
    )
    order = Window.partitionBy("path").orderBy("hour_start")
    steps = hourly.select(
        "path", "hour_start", "live",
        F.coalesce(F.lag("live").over(order), F.lit(False)).alias("was_live"),
    ).where(F.col("live") != F.col("was_live")).select(
        "path", "hour_start", F.when(F.col("live"), 1).otherwise(-1).alias("sign")
    )
    final_live = ev.live_files(ev.path_states(events)).select("path")
    files = corpus_files(read_table(spark, tables_dir, "image_files"))
    hist = colour_histogram(files.select("image_path", "content")).where(
        F.col("colour").isNotNull()
    ).persist()
    try:
        counts = hist.join(final_live.withColumnRenamed("path", "image_path"), "image_path")
        top = cov.top_colours(cov.colour_coverage(counts), 1).select("hex_colour").first()
        top_hex = top[0] if top else None
        per_path = hist.groupBy(F.col("image_path").alias("path")).agg(
            F.sum("pixel_count").alias("pixels"),
            F.sum(F.when(hex_colour("colour") == F.lit(top_hex), F.col("pixel_count"))
                  .otherwise(0)).alias("top_pixels"),
        )
        deltas = steps.join(per_path, "path").groupBy("hour_start").agg(
            F.sum(F.col("sign") * F.col("pixels")).alias("d_pixels"),
            F.sum(F.col("sign") * F.col("top_pixels")).alias("d_top"),
        )
        running = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
        series = deltas.select(
            "hour_start",
            F.sum("d_pixels").over(running).alias("live_pixels"),
            F.sum("d_top").over(running).alias("top_colour_pixels"),
        ).select(
            "hour_start",
            "live_pixels",
            F.lit(top_hex).alias("top_colour"),
            "top_colour_pixels",
            (F.try_divide(F.col("top_colour_pixels").cast("double"), F.col("live_pixels"))
             * 100.0).alias("coverage_percentage"),
        )
        return _materialise(spark, series, output)
    finally:
        hist.unpersist()


def _materialise(spark: SparkSession, df: DataFrame, output: str | None) -> DataFrame:
    """Write a result under the job's output folder and return it as read back."""
    out = f"{(output or new_scratch_folder(spark, 'series')).rstrip('/')}/result"
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

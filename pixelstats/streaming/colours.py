"""Incremental colour analysis under a stream of file changes.

Each micro-batch of deduplicated change notifications names the paths that changed. Only those
paths are re-examined: their current state is resolved from the event table, live paths that
exist in the image listing and pass the name rule are decoded and counted, and their rows in the
keyed ``detailed`` and ``per_image`` tables are replaced (removed paths get a tombstone). The
corpus counts then change by the difference between the images' new rows and their old ones, so a
batch costs what it changes, however large the corpus is. Batch folders are
replaced on replay, so a restart from the checkpoint never double counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelstats.operators import coverage as cov
from pixelstats.operators import events as ev
from pixelstats.operators.histogram import colour_histogram
from pixelstats.operators.manifest import files_named
from pixelstats.sources.corpus import name_rule
from pixelstats.streaming import changelog
from pixelstats.streaming.events import apply_event_batch, event_stream

DETAILED = "detailed"
PER_IMAGE = "per_image"
GLOBAL = "global_colours"
PROBLEMS = "problems"
COUNTS = "colour_counts"


def _colour_rows(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    rows = spark.read.parquet(f"{output}/{DETAILED}/{changelog.BATCH}={batch_id}")
    return rows.where(F.col("colour").isNotNull())


def _replaced_rows(spark: SparkSession, batch_id: int, output: str) -> DataFrame | None:
    """The colours that the images of a batch had before it.

    The small per-image table tells which batch wrote each of them last, so that only those
    batches' colours are read.
    """
    images = spark.read.parquet(f"{output}/{PER_IMAGE}")
    touched = images.where(F.col(changelog.BATCH) == batch_id).select("image_path")
    last = images.where(F.col(changelog.BATCH) < batch_id).join(
        touched, "image_path", "left_semi").groupBy("image_path").agg(
        F.max(changelog.BATCH).alias(changelog.BATCH))
    batches = [r[0] for r in last.select(changelog.BATCH).distinct().collect()]
    if not batches:
        return None
    detailed = spark.read.parquet(f"{output}/{DETAILED}").where(
        F.col(changelog.BATCH).isin(batches) & F.col("colour").isNotNull())
    return detailed.join(last, ["image_path", changelog.BATCH], "left_semi")


def _update_counts(spark: SparkSession, batch_id: int, output: str) -> None:
    """Bring the corpus counts up to date by what a batch adds and takes away."""
    parts = [_colour_rows(spark, output, batch_id).select("colour", "pixel_count")]
    before = _replaced_rows(spark, batch_id, output)
    if before is not None:
        parts.append(before.select("colour", -F.col("pixel_count")))
    earlier = changelog.earlier_batches(spark, f"{output}/{COUNTS}", batch_id)
    last = earlier and earlier.agg(F.max(changelog.BATCH)).first()[0]
    if last is not None:
        parts.append(earlier.where(F.col(changelog.BATCH) == last).select(
            "colour", "total_pixel_count"))
    changes = reduce(DataFrame.unionAll, parts)
    changes.groupBy("colour").agg(F.sum("pixel_count").alias("total_pixel_count")).where(
        F.col("total_pixel_count") > 0).write.mode("overwrite").parquet(
        f"{output}/{COUNTS}/{changelog.BATCH}={batch_id}")
    counts = spark.read.parquet(f"{output}/{COUNTS}/{changelog.BATCH}={batch_id}")
    cov.with_coverage(counts).select(
        cov.hex_colour("colour").alias("hex_colour"),
        cov.rgb_label("colour").alias("rgb"),
        "total_pixel_count",
        "coverage_percentage",
    ).write.mode("overwrite").parquet(f"{output}/{GLOBAL}/{changelog.BATCH}={batch_id}")


def _process_batch(spark: SparkSession, listing: DataFrame, output: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        states = apply_event_batch(spark, batch, batch_id, output)
        touched = states.select("path")
        live = states.where(F.col("last_action") != "deleted").select("path")
        files = files_named(listing, live).where(name_rule("path"))
        hist = colour_histogram(
            files.select(F.col("path").alias("image_path"), "content")
        ).persist()
        try:
            readable = hist.where(F.col("colour").isNotNull())
            # Touched paths with no readable content lose their rows.
            gone = touched.join(
                readable.select(F.col("image_path").alias("path")).distinct(), "path",
                "left_anti",
            )
            tomb = gone.select(
                F.col("path").alias("image_path"),
                F.lit(None).cast("int").alias("colour"),
                F.lit(None).cast("bigint").alias("pixel_count"),
                F.lit(True).alias(changelog.DELETED),
            )
            rows = readable.select(
                "image_path", "colour", "pixel_count", F.lit(False).alias(changelog.DELETED)
            )
            changelog.write_batch(rows.unionByName(tomb), batch_id, f"{output}/{DETAILED}")
            per_image = cov.per_image_stats(hist).withColumn(changelog.DELETED, F.lit(False))
            changelog.write_batch(
                per_image.unionByName(tomb.select("image_path", "pixel_count",
                                                  changelog.DELETED)),
                batch_id, f"{output}/{PER_IMAGE}",
            )
            problems = hist.where(F.col("reason").isNotNull()).select(
                F.col("image_path").alias("path"), "reason"
            ).unionByName(
                live.join(listing.select("path"), "path", "left_anti").select(
                    "path", F.lit("live but not in the image listing").alias("reason")
                )
            )
            # A touched path without a problem takes an earlier one off the list.
            listed = touched.join(problems, "path", "left").withColumn(
                changelog.DELETED, F.col("reason").isNull())
            changelog.write_batch(listed, batch_id, f"{output}/{PROBLEMS}")
        finally:
            hist.unpersist()
        _update_counts(spark, batch_id, output)

    return process


def run_incremental_analysis(
    spark: SparkSession, events_source: str, listing: DataFrame, output: str, checkpoint: str
) -> None:
    """Drain the notification stream, keeping the colour tables of the live corpus current.

    ``listing`` is the image store's listing with ``path`` and ``content``.
    """
    stream = ev.first_copies(event_stream(spark, events_source))
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(_process_batch(spark, listing.select("path", "content"), output))
        .option("checkpointLocation", f"{checkpoint}/colours")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_detailed(spark: SparkSession, output: str) -> DataFrame:
    """Current (image_path, colour, pixel_count) rows of the live, readable corpus."""
    return changelog.read_current_groups(spark, f"{output}/{DETAILED}", ["image_path"]).where(
        F.col("colour").isNotNull()
    ).select("image_path", "colour", "pixel_count")


def current_global(spark: SparkSession, output: str) -> DataFrame:
    """Coverage table written after the latest batch."""
    log = spark.read.parquet(f"{output}/{GLOBAL}")
    last = log.select(F.max(changelog.BATCH)).first()[0]
    return log.where(F.col(changelog.BATCH) == last).drop(changelog.BATCH)


def current_problems(spark: SparkSession, output: str) -> DataFrame:
    """Live files that are unreadable or missing from the listing, with the reason."""
    return changelog.read_current(spark, f"{output}/{PROBLEMS}", ["path"]).select("path", "reason")

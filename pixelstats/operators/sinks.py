"""Parquet sinks of the three result tables. Each overwrites its folder, never appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelstats.operators.coverage import coverage_order

GLOBAL_COLOURS = "global_colours"
PER_IMAGE_STATS = "per_image_stats"
DETAILED_COLOURS = "detailed_colours"
REJECTED_IMAGES = "rejected_images"
REPORT = "top_colours_report"


def _folder(output_path: str, name: str) -> str:
    return f"{output_path.rstrip('/')}/{name}"


def write_global_colours(global_colours: DataFrame, output_path: str) -> str:
    """Save coverage rows sorted by coverage descending, then hex_colour, under global_colours.

    The global sort range-partitions the (small, one row per colour) table, so part files hold
    consecutive ranges and a reader that keeps file order sees the ranked table.
    """
    path = _folder(output_path, GLOBAL_COLOURS)
    global_colours.orderBy(*coverage_order()).write.mode("overwrite").parquet(path)
    return path


def write_per_image_stats(per_image_stats: DataFrame, output_path: str) -> str:
    path = _folder(output_path, PER_IMAGE_STATS)
    per_image_stats.write.mode("overwrite").parquet(path)
    return path


def write_detailed_colours(detailed_colours: DataFrame, output_path: str) -> str:
    path = _folder(output_path, DETAILED_COLOURS)
    detailed_colours.write.mode("overwrite").parquet(path)
    return path


def write_rejected_images(rejected_images: DataFrame, output_path: str) -> str:
    path = _folder(output_path, REJECTED_IMAGES)
    rejected_images.write.mode("overwrite").parquet(path)
    return path


def write_report(report: DataFrame, output_path: str) -> str:
    path = _folder(output_path, REPORT)
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def read_result(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    return spark.read.parquet(_folder(output_path, name))

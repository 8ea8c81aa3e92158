"""Corpus-level colour aggregation: counts, totals, coverage shares and rankings.

All of it runs on histogram rows (one per image and colour), so the shuffles carry at most one
row per image and colour before partial aggregation and at most one row per colour after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelstats.functions.colour import coverage_label, hex_colour, rgb_label


def _labels(colour: str = "colour") -> list[Column]:
    return [hex_colour(colour).alias("hex_colour"), rgb_label(colour).alias("rgb")]


def detailed_colours(histogram: DataFrame) -> DataFrame:
    """One row per readable image and colour: image_path, hex_colour, rgb, pixel_count."""
    rows = histogram.where(F.col("colour").isNotNull())
    return rows.select("image_path", *_labels(), "pixel_count")


def per_image_stats(histogram: DataFrame) -> DataFrame:
    """Pixel total per readable image, summed from its colour counts."""
    return (
        histogram.where(F.col("colour").isNotNull())
        .groupBy("image_path")
        .agg(F.sum("pixel_count").alias("pixel_count"))
    )


def rejected_images(histogram: DataFrame) -> DataFrame:
    """Files that could not be read or decoded, with the reason."""
    return histogram.where(F.col("reason").isNotNull()).select("image_path", "reason")


def colour_counts(histogram: DataFrame, *group: str) -> DataFrame:
    """Pixels per packed colour (and per extra grouping columns) over readable images."""
    return (
        histogram.where(F.col("colour").isNotNull())
        .groupBy(*group, "colour")
        .agg(F.sum("pixel_count").alias("total_pixel_count"))
    )


def global_colour_counts(histogram: DataFrame) -> DataFrame:
    """hex_colour, rgb, total_pixel_count per colour over the whole corpus."""
    counts = colour_counts(histogram)
    return counts.select(*_labels(), "total_pixel_count")


def corpus_total_pixels(histogram: DataFrame) -> DataFrame:
    """Exactly one row: total_pixels and n_images over readable images (0 and 0 when none)."""
    per_image = per_image_stats(histogram)
    return per_image.agg(
        F.coalesce(F.sum("pixel_count"), F.lit(0)).cast("bigint").alias("total_pixels"),
        F.count(F.lit(1)).cast("bigint").alias("n_images"),
    )


def with_coverage(counts: DataFrame, *group: str) -> DataFrame:
    """Add coverage_percentage = total_pixel_count / total of its group * 100 (divide first).

    Without grouping columns the corpus total is a scalar subquery over the already aggregated
    counts (at most one row per colour), so no join and no unpartitioned window is needed. With
    grouping columns the per-group totals are a second aggregate joined back on the group key.
    """
    if not group:
        total = counts.select(F.sum("total_pixel_count")).scalar()
        share = F.try_divide(F.col("total_pixel_count").cast("double"), total) * F.lit(100.0)
        return counts.withColumn("coverage_percentage", share)
    totals = counts.groupBy(*group).agg(F.sum("total_pixel_count").alias("_group_total"))
    share = F.try_divide(F.col("total_pixel_count").cast("double"), F.col("_group_total")) * 100.0
    return (
        counts.join(totals, list(group))
        .withColumn("coverage_percentage", share)
        .drop("_group_total")
    )


def colour_coverage(histogram: DataFrame) -> DataFrame:
    """hex_colour, rgb, total_pixel_count, coverage_percentage for every colour of the corpus."""
    counts = with_coverage(colour_counts(histogram))
    return counts.select(*_labels(), "total_pixel_count", "coverage_percentage")


def coverage_order() -> list[Column]:
    """Largest coverage first, ties by hex label ascending: a total order over colours."""
    return [F.col("total_pixel_count").desc(), F.col("hex_colour").asc()]


def colours_by_coverage(coverage: DataFrame, *group: str) -> DataFrame:
    """Rank every colour (per group) from 1 by coverage, with a stable tie order.

    The window runs over aggregated colours, at most 4,096 per group when quantised.
    """
    w = Window.partitionBy(*group).orderBy(*coverage_order())
    return coverage.select(*group, F.row_number().over(w).alias("rank"), *[
        c for c in coverage.columns if c not in group
    ])


def top_colours(coverage: DataFrame, k: int = 10) -> DataFrame:
    """The first k colours by coverage with rank from 1; k = 0 gives no rows.

    The sort and limit plan as a distributed top-k (TakeOrderedAndProject); only the k kept
    rows are ranked.
    """
    if k <= 0:
        return colours_by_coverage(coverage).limit(0)
    top = coverage.orderBy(*coverage_order()).limit(k)
    w = Window.orderBy(*coverage_order())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "hex_colour",
        "rgb",
        "total_pixel_count",
        "coverage_percentage",
    )


def top_colours_report(coverage: DataFrame, k: int = 10) -> DataFrame:
    """The console report: rank, hex_colour, rgb, total_pixel_count and a one-decimal label."""
    return top_colours(coverage, k).select(
        "rank",
        "hex_colour",
        "rgb",
        "total_pixel_count",
        coverage_label("coverage_percentage").alias("coverage_label"),
    )

"""Representative palettes by weighted k-means, for the corpus and for each image."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelstats.functions.colour import blue, green, hex_colour, red
from pixelstats.operators import coverage as cov
from pixelstats.operators import kmeans
from pixelstats.operators.histogram import counted_images
from pixelstats.plans.image_jobs import corpus, histogram


def weighted_points(counts: DataFrame) -> DataFrame:
    """Colour counts as points in RGB space, in one partition.

    They are at most 4,096 quantised colours, so each Lloyd step is a single small task. They are
    shuffled into it: a task that coalesces holds the memory of every partition's sums.
    """
    return counts.select(
        red("colour").cast("double").alias("r"),
        green("colour").cast("double").alias("g"),
        blue("colour").cast("double").alias("b"),
        F.col("total_pixel_count").cast("double").alias("weight"),
        hex_colour("colour").alias("hex_colour"),
        "total_pixel_count",
    ).repartition(1)


def corpus_palette_kmeans(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """k representative colours of the whole corpus, each with the pixels it stands for.

    Points are the quantised colours weighted by their pixels (at most 4,096 rows), started
    from the k colours covering most of the corpus.
    """
    points = weighted_points(cov.colour_counts(histogram(spark, tables_dir))).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        top = (
            points.orderBy(F.col("total_pixel_count").desc(), F.col("hex_colour"))
            .limit(k)
            .collect()
        )
        initial = [(row.r, row.g, row.b) for row in top]
        if not initial:
            return spark.createDataFrame(
                [], "centre int, r double, g double, b double, pixel_count bigint, share double"
            )
        centres, assigned = kmeans.weighted_kmeans(points, initial)
        weights = {
            row.centre: row.w
            for row in assigned.groupBy("centre").agg(F.sum("total_pixel_count").alias("w")).collect()
        }
    finally:
        points.unpersist()
    total = sum(weights.values())
    rows = [
        (i, c[0], c[1], c[2], int(weights.get(i, 0)), weights.get(i, 0) / total if total else 0.0)
        for i, c in enumerate(centres)
    ]
    return spark.createDataFrame(
        rows, "centre int, r double, g double, b double, pixel_count bigint, share double"
    )


def image_palette_kmeans(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each image's own k-colour palette by k-means over its exact colours."""
    images = counted_images(corpus(spark, tables_dir).select("image_path", "content"),
                            quantise=False).where(F.col("reason").isNull())
    return images.select("image_path", "colours", "pixels").mapInPandas(
        kmeans.image_palettes(k),
        "image_path string, centre int, r double, g double, b double, share double",
    )

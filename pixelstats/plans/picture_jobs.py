"""Whole jobs that look at the corpus by subject, by picture, by folder and by month.

Each decodes every file once into a stored table, and derives and writes all its results from that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelstats.functions.colour import (
    blue,
    coverage_label,
    green,
    hex_colour,
    red,
    rgb_label,
)
from pixelstats.functions.paths import collection_of, file_name
from pixelstats.functions.time import utc_month
from pixelstats.jvm import OBJECTS_FUNCTION, PREVIEW_FUNCTION, SUBJECT_FUNCTION
from pixelstats.operators import coverage as cov
from pixelstats.operators import palettes, sinks
from pixelstats.operators.archives import write_archives
from pixelstats.operators.components import connected_components
from pixelstats.operators.histogram import (
    colour_histogram,
    counted_images,
    decoded_pixels,
    once,
)
from pixelstats.operators.synth import encoded, write_files
from pixelstats.plans import analyse
from pixelstats.plans.image_jobs import corpus, histogram, image_files
from pixelstats.plans.similarity_jobs import image_shares, looks, near_duplicates
from pixelstats.session import new_scratch_folder, prepare, stage
from pixelstats.sources.corpus import DEFAULT_FILE_PATTERN, rebalance_images, scan_image_folder
from pixelstats.sources.tables import IMAGE_SPECS, read_table

SUBJECT_COLOURS = "subject_colours"
PLAIN_IMAGES = "plain_images"
PICTURES = "pictures"
FOLDER_REPORT = "folder_report"
CONVERSIONS = "conversions"
ARCHIVE_INDEX = "archive_index"
PREVIEWS = "previews"
OBJECTS = "objects"
OBJECT_COUNTS = "object_counts"


def _write(rows: DataFrame, output_path: str, name: str) -> DataFrame:
    path = f"{output_path.rstrip('/')}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def analyse_subjects(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Quantised colours of what each picture shows, without the plain background around it.

    The background is the colour most frequent along the image's edge, as far as it reaches in from
    there; enclosed areas of the same colour belong to the subject. Writes these rows, the subjects'
    corpus-wide coverage, the images that are all background and the unreadable files.
    """
    out = output_path or new_scratch_folder(spark, "subjects")
    images = stage(counted_images(corpus(spark, tables_dir).select("image_path", "content"),
                                  function=SUBJECT_FUNCTION), "subjects")
    total = F.aggregate("pixels", F.lit(0).cast("bigint"), lambda a, b: a + b)
    colours = images.select(
        "image_path", total.alias("image_pixels"),
        F.inline(F.arrays_zip("colours", "pixels")).alias("colour", "pixel_count"))
    readable = images.where(F.col("reason").isNull())
    sinks.write_global_colours(cov.colour_coverage(colours), out)
    _write(readable.where(F.size("colours") == 0).select("image_path"), out, PLAIN_IMAGES)
    sinks.write_rejected_images(cov.rejected_images(images), out)
    return _write(colours.select(
        "image_path", hex_colour("colour").alias("hex_colour"), rgb_label("colour").alias("rgb"),
        "pixel_count", (F.col("pixel_count") / F.col("image_pixels")).alias("share"),
    ), out, SUBJECT_COLOURS)


def distinct_pictures(histogram: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Which files show the same picture, and the one to keep of each: the largest.

    Files are linked by near-duplicate colours, directly or through other files. Those with equal
    colour counts are grouped first, so that many copies of a file are compared only once.
    Returns image_path, kept_path, files and kept for every readable image of a stored histogram.
    """
    colours = histogram.where(F.col("colour").isNotNull())
    images = stage(looks(colours), "looks")
    shown = images.groupBy("look").agg(F.min("image_path").alias("first"))
    first = shown.select(F.col("first").alias("image_path"))
    pairs = near_duplicates(image_shares(colours.join(first, "image_path", "left_semi")), threshold)
    groups = connected_components(pairs.select("path_a", "path_b"))
    pictures = images.join(shown, "look").join(
        groups.withColumnRenamed("node", "first"), "first", "left").withColumn(
        "picture", F.coalesce("component", "first"))
    kept = pictures.groupBy("picture").agg(
        F.min_by("image_path", F.struct(-F.col("pixels"), "image_path")).alias("kept_path"),
        F.count(F.lit(1)).alias("files"))
    return pictures.join(kept, "picture").select(
        "image_path", "kept_path", "files",
        (F.col("image_path") == F.col("kept_path")).alias("kept"))


def analyse_distinct_pictures(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, threshold: float = 0.1
) -> DataFrame:
    """Count each picture once: colour coverage over one file of every group of near duplicates.

    Writes which file stands for which, and the usual result tables over the files kept. Unreadable
    files are listed, as always.
    """
    out = output_path or new_scratch_folder(spark, "pictures")
    staged = stage(histogram(spark, tables_dir), "histogram")
    pictures = _write(distinct_pictures(staged, threshold), out, PICTURES)
    dropped = pictures.where(~F.col("kept")).select("image_path")
    analyse.save(staged.join(dropped, "image_path", "left_anti"), out)
    return pictures


def analyse_folders(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    file_pattern: str = DEFAULT_FILE_PATTERN,
    reduce_colours: bool = True,
    top_colours: int = 10,
) -> DataFrame:
    """The ranked colour report of every folder at once, each as if it were the whole corpus.

    Files of subfolders belong to the subfolder only. Writes the report and the usual result tables,
    with the folder beside each row; nothing is written when no file matches.
    """
    out = output_path or new_scratch_folder(spark, "folders")
    files = corpus(spark, tables_dir, file_pattern).withColumn(
        "folder", F.regexp_extract("image_path", "^(.*)/", 1))
    staged = stage(colour_histogram(files.select("image_path", "content", "folder"),
                                    reduce_colours, carry=("folder",)), "histogram")
    counts = cov.with_coverage(cov.colour_counts(staged, "folder"), "folder")
    coverage = counts.select("folder", hex_colour("colour").alias("hex_colour"),
                             rgb_label("colour").alias("rgb"), "total_pixel_count",
                             "coverage_percentage")
    report = cov.colours_by_coverage(coverage, "folder").where(
        F.col("rank") <= top_colours).select(
        "folder", "rank", "hex_colour", "rgb", "total_pixel_count",
        coverage_label("coverage_percentage").alias("coverage_label"))
    if staged.isEmpty():
        return spark.createDataFrame([], report.schema)
    colours = staged.where(F.col("colour").isNotNull())
    _write(coverage, out, sinks.GLOBAL_COLOURS)
    _write(colours.select("folder", "image_path", hex_colour("colour").alias("hex_colour"),
                          rgb_label("colour").alias("rgb"), "pixel_count"),
           out, sinks.DETAILED_COLOURS)
    _write(colours.groupBy("folder", "image_path").agg(F.sum("pixel_count").alias("pixel_count")),
           out, sinks.PER_IMAGE_STATS)
    _write(staged.where(F.col("reason").isNotNull()).select("folder", "image_path", "reason"),
           out, sinks.REJECTED_IMAGES)
    return _write(report, out, FOLDER_REPORT)


def _png_name() -> Column:
    """A file name made from ``image_path`` alone, so that it is the same in every run."""
    stem = F.substring(F.regexp_replace(file_name("image_path"), "[^A-Za-z0-9]+", "_"), 1, 60)
    digest = F.substring(F.sha2("image_path", 256), 1, 32)
    return F.concat(F.lit("p"), stem, F.lit("-"), digest, F.lit(".png"))


def _channel_sums(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, width, height, r_sum, g_sum and b_sum of the images in a folder."""
    files = scan_image_folder(spark, folder).select(F.col("path").alias("image_path"), "content")

    def total(channel) -> Column:
        weighted = F.zip_with("colours", "pixels", lambda c, n: channel(c).cast("bigint") * n)
        return F.aggregate(weighted, F.lit(0).cast("bigint"), lambda a, b: a + b)

    return counted_images(files, quantise=False).select(
        file_name("image_path").alias("file_name"), "width", "height",
        total(red).alias("r_sum"), total(green).alias("g_sum"), total(blue).alias("b_sum"))


def convert_corpus(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Rewrite every file that decodes, whatever its name, as an 8-bit RGB PNG in one folder.

    The new name is made from the old path alone, so it is the same in every run. Also writes which
    file became which, and the files that don't decode. Returns each source with the channel sums
    of the file that was written for it, as read back.
    """
    out = (output_path or new_scratch_folder(spark, "converted")).rstrip("/")
    images = decoded_pixels(image_files(spark, tables_dir).select(
        F.col("path").alias("image_path"), "content")).withColumn(
        "file_name", _png_name())
    written = _write(
        write_files(encoded(images.withColumnRenamed("data", "rgb"), F.lit("png")),
                    f"{out}/images", keep=("image_path", "reason")), out, CONVERSIONS)
    sinks.write_rejected_images(cov.rejected_images(written), out)
    return written.where(F.col("path").isNotNull()).select("image_path", "file_name").join(
        _channel_sums(spark, f"{out}/images"), "file_name").select(
        "image_path", "file_name", "width", "height", "r_sum", "g_sum", "b_sum")


def collection_colour_trend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Month-over-month change in the coverage of each collection's ``k`` largest colours.

    A colour that a month lacks has coverage 0; after a month without readable files, or before the
    first one, there is nothing to compare with and the change is null.
    """
    files = corpus(spark, tables_dir).select(
        "image_path", "content", collection_of("image_path").alias("collection"),
        utc_month("modification_time").alias("month")).where(F.col("collection").isNotNull())
    counts = stage(cov.colour_counts(colour_histogram(files, carry=("collection", "month")),
                                     "collection", "month"), "monthly-colours")
    months = counts.groupBy("collection", "month").agg(F.sum("total_pixel_count").alias("pixels"))
    overall = counts.groupBy("collection", "colour").agg(F.sum("total_pixel_count").alias("n"))
    largest = Window.partitionBy("collection").orderBy(F.desc("n"), "colour")
    top = overall.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= k)
    share = F.coalesce(F.col("total_pixel_count"), F.lit(0)) / F.col("pixels") * 100.0
    rows = months.join(top.drop("n"), "collection").join(
        counts, ["collection", "month", "colour"], "left").withColumn("coverage_percentage", share)
    before = Window.partitionBy("collection", "colour").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return rows.select(
        "collection", "month", "rank", hex_colour("colour").alias("hex_colour"),
        "coverage_percentage",
        F.when(follows, F.col("coverage_percentage") - F.lag("coverage_percentage").over(before))
        .alias("change"))


def match_palettes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The pictures that come closest to each colour mix that an image specification asks for."""
    mixes = stage(palettes.wanted_mixes(read_table(spark, tables_dir, IMAGE_SPECS)), "mixes")
    pixels = F.col("width").cast("bigint") * F.col("height")
    images = counted_images(corpus(spark, tables_dir).select("image_path", "content")).where(
        F.col("reason").isNull()).select(
        "image_path", "colours", F.transform("pixels", lambda n: n / pixels).alias("shares"))
    return palettes.matching_vectors(mixes, stage(images, "shares"), k)


def pack_files(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    archive_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack all files of the store into few archives, and write an index of where each one lies.

    Later runs can then read a few large files instead of opening every small one.
    """
    out = (output_path or new_scratch_folder(spark, "archives")).rstrip("/")
    files = image_files(spark, tables_dir).select(F.col("path").alias("image_path"), "content")
    return _write(write_archives(files, f"{out}/archives", archive_bytes), out, ARCHIVE_INDEX)


def _pictures(spark: SparkSession, tables_dir: str, function: str, argument: int) -> DataFrame:
    """image_path and the fields that a function of the image codec returns for each corpus file."""
    prepare(spark)
    files = rebalance_images(corpus(spark, tables_dir).select("image_path", "content"))
    return files.select("image_path", once(f"{function}(content, {int(argument)})").alias("d")
                        ).select("image_path", "d.*")


def make_previews(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, max_side: int = 128
) -> DataFrame:
    """Write a small PNG copy of every picture, at most ``max_side`` pixels wide and tall.

    Also writes these rows and the unreadable files. The channel sums are those of the written file,
    as read back.
    """
    out = (output_path or new_scratch_folder(spark, "previews")).rstrip("/")
    images = _pictures(spark, tables_dir, PREVIEW_FUNCTION, max_side).withColumn(
        "file_name", _png_name())
    written = stage(write_files(encoded(images, F.lit("png")), f"{out}/images",
                                keep=("image_path", "reason")), "previews")
    sinks.write_rejected_images(cov.rejected_images(written), out)
    if written.where(F.col("path").isNotNull()).isEmpty():
        return spark.createDataFrame([], "image_path string, file_name string, width int, "
                                     "height int, r_sum bigint, g_sum bigint, b_sum bigint")
    return _write(written.where(F.col("path").isNotNull()).select("image_path", "file_name").join(
        _channel_sums(spark, f"{out}/images"), "file_name").select(
        "image_path", "file_name", "width", "height", "r_sum", "g_sum", "b_sum"), out, PREVIEWS)


def measure_objects(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, min_pixels: int = 10
) -> DataFrame:
    """Size, place and mean colour of each separate object that a picture shows.

    An object is a connected part of the picture's subject (see :func:`analyse_subjects`) with at
    least ``min_pixels`` pixels. Also writes how many each readable image has, and the unreadable
    files.
    """
    out = output_path or new_scratch_folder(spark, "objects")
    images = stage(_pictures(spark, tables_dir, OBJECTS_FUNCTION, min_pixels), "objects")
    sinks.write_rejected_images(cov.rejected_images(images), out)
    _write(images.where(F.col("reason").isNull()).select(
        "image_path", F.size("objects").alias("objects")), out, OBJECT_COUNTS)
    return _write(images.select("image_path", F.inline("objects")).select(
        "image_path", "x", "y", "width", "height", "pixel_count",
        *[(F.col(f"{c}_sum") / F.col("pixel_count")).alias(f"mean_{c}") for c in "rgb"],
    ), out, OBJECTS)

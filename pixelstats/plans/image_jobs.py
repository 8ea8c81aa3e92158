"""Colour-coverage jobs over an ``image_files`` table (a directory listing with file bytes).

Each function takes the session and the folder holding the input tables and returns a lazy
DataFrame; the corpus is the listing's files that pass the folder-scan name rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelstats.functions.colour import hex_colour, rgb_label
from pixelstats.operators import coverage as cov
from pixelstats.operators import sinks
from pixelstats.operators.histogram import colour_histogram, counted_images
from pixelstats.plans.analyse import analyse_images as run_analysis
from pixelstats.session import new_scratch_folder
from pixelstats.sources.corpus import (
    DEFAULT_FILE_PATTERN,
    corpus_files,
    discover_images as discover,
    read_image_bytes as read_bytes,
)
from pixelstats.sources.tables import IMAGE_FILES, read_table


def image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, IMAGE_FILES)


def corpus(
    spark: SparkSession, tables_dir: str, file_pattern: str = DEFAULT_FILE_PATTERN
) -> DataFrame:
    """Corpus files of the listing: image_path, content and the other listing columns."""
    return corpus_files(image_files(spark, tables_dir), file_pattern)


def histogram(spark: SparkSession, tables_dir: str, quantise: bool = True) -> DataFrame:
    return colour_histogram(corpus(spark, tables_dir).select("image_path", "content"), quantise)


def discover_images(
    spark: SparkSession, tables_dir: str, file_pattern: str = DEFAULT_FILE_PATTERN
) -> DataFrame:
    """Paths a folder scan picks up by name: the pattern plus the four always-added extensions."""
    return discover(image_files(spark, tables_dir).select("path"), file_pattern)


def read_image_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """image_path, n_bytes and content of every corpus file, read by the executors."""
    return read_bytes(corpus(spark, tables_dir))


def decode_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file decoded by its content: format, width, height, decoded."""
    files = image_files(spark, tables_dir).select(F.col("path").alias("image_path"), "content")
    d = counted_images(files)
    return d.select(
        "image_path",
        "format",
        "width",
        "height",
        F.col("format").isNotNull().alias("decoded"),
    )


def image_total_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width, height and width * height of each readable corpus file's first frame."""
    d = counted_images(corpus(spark, tables_dir).select("image_path", "content"))
    return d.where(F.col("reason").isNull()).select(
        "image_path",
        "width",
        "height",
        (F.col("width").cast("bigint") * F.col("height")).alias("total_pixels"),
    )


def image_histogram(spark: SparkSession, tables_dir: str, quantise: bool = True) -> DataFrame:
    """image_path, packed colour and pixel_count per readable corpus file and colour."""
    return (
        histogram(spark, tables_dir, quantise)
        .where(F.col("colour").isNotNull())
        .select("image_path", "colour", "pixel_count")
    )


def colour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable image's nested profile: colours ascending by (r, g, b), and its total."""
    h = histogram(spark, tables_dir).where(F.col("colour").isNotNull())
    grouped = h.groupBy("image_path").agg(
        F.array_sort(F.collect_list(F.struct("colour", "pixel_count"))).alias("entries"),
        F.max("image_pixels").alias("total_pixels"),
    )
    colours = F.transform(
        "entries",
        lambda e: F.struct(
            hex_colour(e["colour"]).alias("hex_colour"),
            rgb_label(e["colour"]).alias("rgb"),
            e["pixel_count"].alias("pixel_count"),
        ),
    )
    return grouped.select(
        "image_path",
        F.struct(colours.alias("colours"), F.col("total_pixels")).alias("image_data"),
    )


def detailed_colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.detailed_colours(histogram(spark, tables_dir))


def per_image_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.per_image_stats(histogram(spark, tables_dir))


def rejected_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.rejected_images(histogram(spark, tables_dir))


def corpus_total_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.corpus_total_pixels(histogram(spark, tables_dir))


def global_colour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.global_colour_counts(histogram(spark, tables_dir))


def colour_coverage(spark: SparkSession, tables_dir: str, quantise: bool = True) -> DataFrame:
    return cov.colour_coverage(histogram(spark, tables_dir, quantise))


def colours_by_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.colours_by_coverage(colour_coverage(spark, tables_dir))


def top_colours(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return cov.top_colours(colour_coverage(spark, tables_dir), k)


def top_colours_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return cov.top_colours_report(colour_coverage(spark, tables_dir), k)


def analyse_images(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    quantise: bool = True,
    file_pattern: str = DEFAULT_FILE_PATTERN,
    top_k: int = 10,
) -> DataFrame:
    """Run the whole job, writing its tables (to a new scratch folder unless given one).

    ``file_pattern`` chooses files beside the image extensions that are always read, and
    ``top_k`` is the length of the written report. Returns the global colour table as read back
    from what was written.
    """
    out = output_path or new_scratch_folder(spark, "analysis")
    result = run_analysis(corpus(spark, tables_dir, file_pattern), quantise, out, top_k)
    return result.global_colours


def analyse_images_exact(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """The whole job with quantising switched off: every exact 24-bit colour."""
    return analyse_images(spark, tables_dir, output_path, quantise=False)


def _saved(spark: SparkSession, tables_dir: str, rows: DataFrame,
           write: Callable[[DataFrame, str], str], output_path: str | None) -> DataFrame:
    """Write a result table and read it back; a corpus without files leaves earlier output alone."""
    if corpus(spark, tables_dir).select("image_path").isEmpty():
        return spark.createDataFrame([], rows.schema)
    return spark.read.parquet(write(rows, output_path or new_scratch_folder(spark, "analysis")))


def write_global_colours(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Save the coverage table under output_path/global_colours and return it as read back."""
    rows = colour_coverage(spark, tables_dir)
    return _saved(spark, tables_dir, rows, sinks.write_global_colours, output_path)


def write_per_image_stats(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Save the pixel totals under output_path/per_image_stats and return them as read back."""
    rows = per_image_stats(spark, tables_dir)
    return _saved(spark, tables_dir, rows, sinks.write_per_image_stats, output_path)


def write_detailed_colours(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Save the histograms under output_path/detailed_colours and return them as read back."""
    rows = detailed_colours(spark, tables_dir)
    return _saved(spark, tables_dir, rows, sinks.write_detailed_colours, output_path)


# Reference SQL (DuckDB dialect) for the listing-level jobs, which need no decoding.
CORPUS_FILES_SQL = """
SELECT * FROM image_files
WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '[^.].*\\.(jpg|png|jpeg|gif|bmp)')
"""

DISCOVER_IMAGES_SQL = f"SELECT path AS image_path FROM ({CORPUS_FILES_SQL})"

READ_IMAGE_BYTES_SQL = f"""
SELECT path AS image_path, octet_length(content)::BIGINT AS n_bytes, content
FROM ({CORPUS_FILES_SQL})
"""

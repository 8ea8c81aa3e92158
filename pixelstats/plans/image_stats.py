"""Analytics over the corpus of an ``image_files`` table: per-image profiles, per-collection and
per-month coverage, storage and format census, and duplicate content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelstats.functions.colour import hex_colour, rgb_label
from pixelstats.functions.paths import collection_of, file_name
from pixelstats.functions.time import utc_month
from pixelstats.operators import coverage as cov
from pixelstats.operators import profiles
from pixelstats.operators.histogram import (
    colour_histogram,
    counted_images,
    decoded_pixels,
    image_stats,
)
from pixelstats.plans.image_jobs import corpus, histogram, image_files
from pixelstats.session import new_scratch_folder, stage
from pixelstats.sources.corpus import name_rule


def _readable_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return image_stats(decoded_pixels(corpus(spark, tables_dir).select("image_path", "content")))


def _labelled(counts: DataFrame, *group: str) -> DataFrame:
    return counts.select(
        *group,
        hex_colour("colour").alias("hex_colour"),
        rgb_label("colour").alias("rgb"),
        "total_pixel_count",
        "coverage_percentage",
    )


def collection_histogram(spark: SparkSession, tables_dir: str, quantise: bool = True):
    files = corpus(spark, tables_dir).withColumn("collection", collection_of("image_path"))
    return colour_histogram(
        files.select("image_path", "content", "collection"), quantise, carry=("collection",)
    )


def collection_colour_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantised coverage computed separately for each collection folder."""
    h = stage(collection_histogram(spark, tables_dir), "histogram").where(
        F.col("collection").isNotNull())
    counts = cov.with_coverage(cov.colour_counts(h, "collection"), "collection")
    return _labelled(counts, "collection")


def coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantised coverage per UTC month of file modification."""
    files = corpus(spark, tables_dir).withColumn("month", utc_month("modification_time"))
    h = colour_histogram(files.select("image_path", "content", "month"), carry=("month",))
    counts = cov.with_coverage(cov.colour_counts(h, "month"), "month")
    return _labelled(counts, "month").drop("rgb")


def dominant_colour_per_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.dominant_colour(histogram(spark, tables_dir))


def image_top_colours(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return profiles.top_colours_per_image(histogram(spark, tables_dir), k)


def colour_entropy_per_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.entropy_bits(histogram(spark, tables_dir))


def colour_diversity_per_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct quantised and exact colours of each readable image, with its pixel count."""
    return _readable_stats(spark, tables_dir).select(
        "image_path", "quantised_colours", "exact_colours", "pixel_count"
    )


def mean_colour_per_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arithmetic mean of each exact channel over the image's pixels."""
    s = _readable_stats(spark, tables_dir)
    return s.select(
        "image_path",
        *[F.try_divide(F.col(f"{c}_sum").cast("double"), F.col("pixel_count")).alias(f"mean_{c}")
          for c in "rgb"],
    )


def greyscale_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable images whose every pixel has r = g = b, with their number of grey shades."""
    s = _readable_stats(spark, tables_dir)
    return s.where("greyscale").select(
        "image_path", "pixel_count", F.col("grey_shades").alias("shades")
    )


def colours_covering_share(spark: SparkSession, tables_dir: str, target: float = 50.0):
    """The fewest top colours whose running coverage reaches ``target`` percent."""
    from pixelstats.plans.image_jobs import colours_by_coverage

    return profiles.cumulative_coverage(colours_by_coverage(spark, tables_dir), target)


# The usual extensions of each decodable format, for the format census.
USUAL_EXTENSIONS = {"png": ("png",), "gif": ("gif",), "bmp": ("bmp",), "jpeg": ("jpg", "jpeg")}


def _claimed_extension():
    name = file_name("image_path")
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise("")


def _extension_matches_content():
    """True when the decoded format is one the file's extension usually names."""
    usual = F.lit(False)
    for f, exts in USUAL_EXTENSIONS.items():
        usual = usual | ((F.col("format") == f) & _claimed_extension().isin(*exts))
    return F.coalesce(usual, F.lit(False))


def format_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per claimed extension and true format, flagging mismatches."""
    files = image_files(spark, tables_dir).select(
        F.col("path").alias("image_path"), "content", "length"
    )
    d = counted_images(files, carry=("length",))
    fmt = F.coalesce(F.col("format"), F.lit("unreadable"))
    return (
        d.select(_claimed_extension().alias("extension"), fmt.alias("format"), "length",
                 _extension_matches_content().alias("usual"))
        .groupBy("extension", "format")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("bytes"),
            (~F.bool_and("usual")).alias("mismatched"),
        )
    )


def collection_format_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection and UTC month of modification, files whose content is not the format
    their extension names (unreadable files included), to spot a misconfigured uploader.

    Only files whose extension names an image format count; sidecar files make no such claim."""
    files = image_files(spark, tables_dir).select(
        F.col("path").alias("image_path"),
        "content",
        collection_of("path").alias("collection"),
        utc_month("modification_time").alias("month"),
    )
    files = files.where(_claimed_extension().isin([x for e in USUAL_EXTENSIONS.values() for x in e]))
    d = counted_images(files, carry=("collection", "month")).where(
        F.col("collection").isNotNull()
    )
    mismatched = ~_extension_matches_content()
    return d.groupBy("collection", "month").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(mismatched, 1)).alias("mismatched_files"),
    ).withColumn("mismatched_share", F.col("mismatched_files") / F.col("files"))


def duplicate_content_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose bytes equal another file's, grouped under the smallest path of the group.

    Files are grouped by length and SHA-256 of the content, so only a 32-byte digest per file is
    shuffled, never the bytes themselves. The digests are written once to the shared scratch
    folder, so the content is read and hashed once although the groups are joined back to files.
    """
    digests = image_files(spark, tables_dir).where(F.col("length") > 0).select(
        "path", "length", F.sha2("content", 256).alias("digest")
    )
    staged = new_scratch_folder(spark, "digests")
    digests.write.parquet(staged)
    files = spark.read.parquet(staged)
    groups = files.groupBy("length", "digest").agg(
        F.min("path").alias("group_path"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") > 1)
    return files.join(groups, ["length", "digest"]).select(
        "path", "group_path", "group_size", "length"
    )


def storage_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes, corpus files, readable files and pixels per collection folder.

    One scan and one decode pass: only files that pass the name rule are decoded.
    """
    files = image_files(spark, tables_dir).select(
        F.col("path").alias("image_path"),
        "length",
        collection_of("path").alias("collection"),
        name_rule("path").alias("in_corpus"),
        "content",
    )
    files = files.withColumn("content", F.when(F.col("in_corpus"), F.col("content")))
    d = counted_images(files, carry=("length", "collection", "in_corpus"))
    readable = F.col("in_corpus") & F.col("format").isNotNull()
    pixels = F.when(readable, F.col("width").cast("bigint") * F.col("height"))
    return (
        d.where(F.col("collection").isNotNull())
        .groupBy("collection")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("bytes"),
            F.count(F.when(F.col("in_corpus"), 1)).alias("corpus_files"),
            F.count(F.when(readable, 1)).alias("readable_files"),
            F.coalesce(F.sum(pixels), F.lit(0)).cast("bigint").alias("pixels"),
        )
    )


def rejected_images_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable corpus files and their bytes per collection and kind of failure.

    The kind is the decoder's reason up to the first ':' (the detail after it varies per file),
    so a data-quality report can tell empty uploads from wrong formats and truncated files.
    """
    files = corpus(spark, tables_dir).withColumn("collection", collection_of("image_path"))
    d = counted_images(files.select("image_path", "content", "collection", "length"),
                       carry=("collection", "length"))
    return (
        d.where(F.col("reason").isNotNull())
        .groupBy("collection", F.substring_index("reason", ":", 1).alias("reason"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    )


# Quantised channels at or below DARK_LEVEL count as near-black, at or above BRIGHT_LEVEL as
# near-white; an image is flagged when such pixels cover at least EXPOSURE_SHARE of it.
DARK_LEVEL = 32
BRIGHT_LEVEL = 224
EXPOSURE_SHARE = 0.5


def image_exposure_flags(
    spark: SparkSession, tables_dir: str, min_share: float = EXPOSURE_SHARE
) -> DataFrame:
    """Readable images that are mostly near-black or near-white (under- or over-exposed).

    One row per flagged image: image_path, dark_share and bright_share (shares of pixels whose
    quantised channels are all at most 32, or all at least 224) and exposure ('under' or 'over').
    """
    from pixelstats.functions.colour import blue, green, red

    s = profiles.shares(stage(histogram(spark, tables_dir), "histogram"))
    channels = [red("colour"), green("colour"), blue("colour")]
    dark = F.greatest(*channels) <= DARK_LEVEL
    bright = F.least(*channels) >= BRIGHT_LEVEL
    per_image = s.groupBy("image_path").agg(
        F.sum(F.when(dark, F.col("share")).otherwise(0.0)).alias("dark_share"),
        F.sum(F.when(bright, F.col("share")).otherwise(0.0)).alias("bright_share"),
    )
    exposure = F.when(F.col("dark_share") >= min_share, "under").when(
        F.col("bright_share") >= min_share, "over"
    )
    return per_image.withColumn("exposure", exposure).where(F.col("exposure").isNotNull())


def colour_cooccurrence(spark: SparkSession, tables_dir: str, min_share: float = 0.05):
    """Pairs of colours prominent together in images, and in how many images.

    A colour is prominent when it covers at least ``min_share`` of an image, so an image has at
    most 1 / min_share prominent colours and contributes a bounded number of pairs.
    """
    s = profiles.shares(stage(histogram(spark, tables_dir), "histogram")).where(F.col("share") >= min_share)
    a = s.select("image_path", F.col("colour").alias("a"))
    b = s.select("image_path", F.col("colour").alias("b"))
    pairs = a.join(b, "image_path").where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("images")).select(
        hex_colour("a").alias("colour_a"), hex_colour("b").alias("colour_b"), "images"
    )


def collection_vectors(spark: SparkSession, tables_dir: str):
    """Per-image share rows with collection, and per-collection share vectors."""
    h = stage(collection_histogram(spark, tables_dir), "histogram").where(
        F.col("collection").isNotNull())
    image_shares = profiles.shares(h)
    counts = cov.with_coverage(cov.colour_counts(h, "collection"), "collection")
    group_shares = counts.select(
        "collection", "colour", (F.col("coverage_percentage") / 100.0).alias("share")
    )
    return image_shares, group_shares


def colour_outlier_images(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per collection, the k images whose colours differ most from their collection's."""
    image_shares, group_shares = collection_vectors(spark, tables_dir)
    d = profiles.vector_distance_to_group(image_shares, group_shares, "collection")
    order = [F.col("distance").desc(), F.col("image_path")]
    ranked = profiles.top_k_per_group(d, "collection", order, k, salt_column="image_path")
    return ranked.select("collection", "rank", F.col("image_path").alias("path"), "distance")


def collection_colour_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L1 distance between every pair of collections' coverage vectors."""
    _, v = collection_vectors(spark, tables_dir)
    names = v.select("collection").distinct()
    pairs = names.alias("x").join(
        names.alias("y"), F.col("x.collection") < F.col("y.collection")
    ).select(F.col("x.collection").alias("collection_a"), F.col("y.collection").alias("collection_b"))
    a = pairs.join(v.withColumnRenamed("collection", "collection_a"), "collection_a").select(
        "collection_a", "collection_b", "colour", F.col("share").alias("sa")
    )
    b = pairs.join(v.withColumnRenamed("collection", "collection_b"), "collection_b").select(
        "collection_a", "collection_b", "colour", F.col("share").alias("sb")
    )
    both = a.join(b, ["collection_a", "collection_b", "colour"], "full_outer")
    diff = F.abs(F.coalesce(F.col("sa"), F.lit(0.0)) - F.coalesce(F.col("sb"), F.lit(0.0)))
    return both.groupBy("collection_a", "collection_b").agg(F.sum(diff).alias("distance"))


# Reference SQL (DuckDB dialect): copies grouped on the bytes themselves.
DUPLICATE_CONTENT_FILES_SQL = """
WITH f AS (SELECT path, length, content FROM image_files WHERE length > 0),
g AS (
    SELECT content, min(path) AS group_path, count(*)::BIGINT AS group_size
    FROM f GROUP BY content HAVING count(*) > 1
)
SELECT f.path, g.group_path, g.group_size, f.length FROM f JOIN g USING (content)
"""

"""Jobs over a ``rasters`` table: images already decoded the way an image reader returns them.

Rows carry ``origin`` (a percent-encoded file URI), height, width, n_channels (1 grey, 3 BGR or
4 BGRA), mode and row-major ``data``. Undecodable or inconsistent rows are set aside as invalid.
Nothing here decodes files; the pixel work runs in Arrow kernels next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelstats.functions.colour import coverage_label as label, hex_colour as hex_label
from pixelstats.functions.colour import rgb_label as rgb_text
from pixelstats.operators import coverage as cov
from pixelstats.operators.histogram import (
    histogram_of,
    image_stats,
    pixel_rows,
    raster_pixels,
)
from pixelstats.session import prepare
from pixelstats.sources.corpus import rebalance_images
from pixelstats.sources.tables import RASTERS, read_table


def valid_rasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    rasters = read_table(spark, tables_dir, RASTERS)
    return rebalance_images(raster_pixels(rasters))


def rasters_colour_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantised colour coverage over the valid rasters."""
    return cov.colour_coverage(histogram_of(valid_rasters(spark, tables_dir), quantise=True))


def _exact_colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = histogram_of(valid_rasters(spark, tables_dir), quantise=False)
    return h.where(F.col("colour").isNotNull()).select("colour").distinct()


def hex_colour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct exact colour of the rasters with its '#rrggbb' label."""
    return _exact_colours(spark, tables_dir).select("colour", hex_label("colour").alias("hex_colour"))


def rgb_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct exact colour of the rasters with its '(r,g,b)' label."""
    return _exact_colours(spark, tables_dir).select("colour", rgb_text("colour").alias("rgb"))


def coverage_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantised raster coverage as the report prints it: one decimal and a '%' sign."""
    return rasters_colour_coverage(spark, tables_dir).select(
        "hex_colour", label("coverage_percentage").alias("coverage_label")
    )


def normalise_rgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid raster as 8-bit RGB, summarised by its red, green and blue sums."""
    stats = image_stats(valid_rasters(spark, tables_dir))
    return stats.select(
        "image_path", "width", "height", "r_sum", "g_sum", "b_sum"
    )


def image_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pixel of each valid raster: image_path, x, y, r, g, b."""
    return pixel_rows(valid_rasters(spark, tables_dir))


def quantise_colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pixels of :func:`image_pixels` with each channel floored to a multiple of 16."""
    px = image_pixels(spark, tables_dir)
    return px.select(
        "image_path",
        "x",
        "y",
        *[F.col(c).bitwiseAND(0xF0).alias(c) for c in ("r", "g", "b")],
    )


# Reference SQL (DuckDB dialect) for the raster jobs, used to test them independently of the
# Arrow kernels: each raster's bytes become a list of integers, indexed per pixel.
VALID_RASTER_PIXELS_SQL = """
WITH valid AS (
    SELECT origin, width, height, n_channels,
           list_transform(regexp_extract_all(hex(data), '..'), lambda h: ('0x' || h)::INTEGER) AS bytes
    FROM rasters
    WHERE width >= 1 AND height >= 1 AND n_channels IN (1, 3, 4)
      AND octet_length(data) = width * height * n_channels
), px AS (
    SELECT origin, width, unnest(list_transform(range(width * height), lambda p: {
        'p': p,
        'r': bytes[p * n_channels + CASE WHEN n_channels = 1 THEN 1 ELSE 3 END],
        'g': bytes[p * n_channels + CASE WHEN n_channels = 1 THEN 1 ELSE 2 END],
        'b': bytes[p * n_channels + 1]}), recursive := true)
    FROM valid
)
SELECT origin, p % width AS x, p // width AS y, r, g, b FROM px
"""

RASTERS_COLOUR_COVERAGE_SQL = f"""
WITH px AS ({VALID_RASTER_PIXELS_SQL}),
q AS (
    SELECT r // 16 * 16 AS r, g // 16 * 16 AS g, b // 16 * 16 AS b, count(*)::BIGINT AS n
    FROM px GROUP BY ALL
)
SELECT printf('#%02x%02x%02x', r, g, b) AS hex_colour,
       printf('(%d,%d,%d)', r, g, b) AS rgb,
       n AS total_pixel_count,
       n / (SELECT sum(n) FROM q) * 100 AS coverage_percentage
FROM q
"""

RASTER_HEX_COLOURS_SQL = f"""
WITH px AS ({VALID_RASTER_PIXELS_SQL})
SELECT DISTINCT (r * 65536 + g * 256 + b)::INTEGER AS colour,
       printf('#%02x%02x%02x', r, g, b) AS hex_colour
FROM px
"""

RASTER_RGB_LABELS_SQL = f"""
WITH px AS ({VALID_RASTER_PIXELS_SQL})
SELECT DISTINCT (r * 65536 + g * 256 + b)::INTEGER AS colour,
       printf('(%d,%d,%d)', r, g, b) AS rgb
FROM px
"""

RASTER_CHANNEL_SUMS_SQL = f"""
WITH px AS ({VALID_RASTER_PIXELS_SQL})
SELECT url_decode(replace(substr(origin, 8), '+', '%2B')) AS image_path,
       any_value(width) AS width, any_value(height) AS height,
       sum(r)::BIGINT AS r_sum, sum(g)::BIGINT AS g_sum, sum(b)::BIGINT AS b_sum
FROM px JOIN (SELECT origin, width, height FROM rasters) USING (origin)
GROUP BY origin
"""

RASTER_PIXEL_ROWS_SQL = f"""
WITH px AS ({VALID_RASTER_PIXELS_SQL})
SELECT url_decode(replace(substr(origin, 8), '+', '%2B')) AS image_path,
       x::INTEGER AS x, y::INTEGER AS y, r, g, b
FROM px
"""

RASTER_QUANTISED_PIXEL_ROWS_SQL = f"""
WITH px AS ({VALID_RASTER_PIXELS_SQL})
SELECT url_decode(replace(substr(origin, 8), '+', '%2B')) AS image_path,
       x::INTEGER AS x, y::INTEGER AS y, r // 16 * 16 AS r, g // 16 * 16 AS g, b // 16 * 16 AS b
FROM px
"""

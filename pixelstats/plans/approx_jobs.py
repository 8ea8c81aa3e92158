"""Approximate and sampled summaries of the corpus, for fast answers over very large collections."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from pixelstats.functions.colour import hex_colour
from pixelstats.functions.paths import collection_of
from pixelstats.operators import coverage as cov
from pixelstats.operators.histogram import colour_histogram, counted_images
from pixelstats.plans.image_jobs import corpus, histogram
from pixelstats.session import prepare

# Relative standard deviation of the HyperLogLog++ distinct-colour sketch (1%).
DISTINCT_RSD = 0.01
SIZE_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Rank accuracy of percentile_approx: error at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct exact colours per collection and over the whole corpus ('*').

    Each image is reduced to its exact colours first; a HyperLogLog++ sketch per group then
    merges partial sketches, so memory stays fixed however many colours there are. A rollup
    gives the per-collection rows and the corpus row in one aggregation.
    """
    files = corpus(spark, tables_dir).withColumn("collection", collection_of("image_path"))
    h = colour_histogram(
        files.select("image_path", "content", "collection"), quantise=False, carry=("collection",)
    ).where(F.col("colour").isNotNull())
    rolled = h.rollup("collection").agg(
        F.approx_count_distinct("colour", DISTINCT_RSD).cast("bigint").alias("distinct_colours"),
        F.grouping("collection").alias("g"),
    )
    named = rolled.where((F.col("g") == 1) | F.col("collection").isNotNull())
    return named.select(
        F.when(F.col("g") == 1, F.lit("*")).otherwise(F.col("collection")).alias("collection"),
        "distinct_colours",
    )


def _binomial_batches(fraction: float, seed: int):
    """mapInArrow kernel: thin each (colour, pixel_count) to Binomial(pixel_count, fraction).

    Keeping each pixel independently with probability ``fraction`` keeps a Binomial number of
    an image's pixels of each colour, so the pixels themselves are never materialised.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in batches:
            colours = batch.column("colour").to_numpy(zero_copy_only=False)
            counts = batch.column("pixel_count").to_numpy(zero_copy_only=False)
            first = batch.column("image_path")[0].as_py() if batch.num_rows else ""
            rng = np.random.default_rng([seed, zlib.crc32(first.encode()), batch.num_rows])
            kept = rng.binomial(counts.astype(np.int64), fraction)
            yield pa.RecordBatch.from_arrays(
                [pa.array(colours, pa.int32()), pa.array(kept, pa.int64())],
                names=["colour", "sampled"],
            )

    return kernel


def sampled_colour_coverage(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int | None = None
) -> DataFrame:
    """Quantised coverage estimated from a random sample keeping each pixel with ``fraction``."""
    prepare(spark)
    if seed is None:
        seed = int(np.random.SeedSequence().entropy % (1 << 31))
    rows = histogram(spark, tables_dir).where(F.col("colour").isNotNull()).select(
        "image_path", "colour", "pixel_count"
    )
    schema = StructType(
        [StructField("colour", IntegerType(), False), StructField("sampled", LongType(), False)]
    )
    thinned = rows.mapInArrow(_binomial_batches(fraction, seed), schema)
    counts = thinned.groupBy("colour").agg(F.sum("sampled").alias("total_pixel_count"))
    counts = cov.with_coverage(counts.where(F.col("total_pixel_count") > 0))
    return counts.select(hex_colour("colour").alias("hex_colour"), "coverage_percentage")


def approx_top_colours(
    spark: SparkSession, tables_dir: str, min_share: float = 1.0
) -> DataFrame:
    """Colours covering at least ``min_share`` percent, with their pixel counts.

    Quantised colours are at most 4,096 keys, so the map-side partial aggregation holds at most
    4,096 counters per task whatever the corpus size: one pass, bounded memory, and counts that
    are exact rather than sketched.
    """
    counts = cov.with_coverage(cov.colour_counts(histogram(spark, tables_dir)))
    return counts.where(F.col("coverage_percentage") >= min_share).select(
        hex_colour("colour").alias("hex_colour"),
        F.col("total_pixel_count").alias("estimated_pixels"),
    )


def approx_image_size_quantiles(
    spark: SparkSession, tables_dir: str, quantiles: Sequence[float] = SIZE_QUANTILES
) -> DataFrame:
    """Approximate quantiles of pixels (width * height) and bytes over readable corpus files."""
    d = counted_images(corpus(spark, tables_dir).select("image_path", "content", "length"),
                       carry=("length",))
    sizes = d.where(F.col("reason").isNull()).select(
        (F.col("width").cast("bigint") * F.col("height")).alias("pixels"), "length"
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = sizes.agg(
        F.percentile_approx("pixels", qs, QUANTILE_ACCURACY).alias("p"),
        F.percentile_approx("length", qs, QUANTILE_ACCURACY).alias("b"),
    )
    return agg.select(
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("p").alias("pixels"),
                                  F.col("b").alias("bytes")))
    ).select("col.q", "col.pixels", "col.bytes")

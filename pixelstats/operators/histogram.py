"""Per-image colour histograms, counted in the JVM while the image is decoded.

The plan is ``scan -> pixelstats_count -> inline``. Images are decoded in strips, so memory does not
grow with their size, and what leaves the function is at most one entry per colour (4,096 when
quantised), never a raster. Everything after the histogram is built-in column expressions and
partial/final aggregation. Images that were decoded elsewhere (``rasters``) are counted by an Arrow
kernel instead.

Histogram rows: ``image_path string, colour int, pixel_count bigint, image_pixels bigint,
reason string``. A readable image gives one row per colour with ``reason`` null and
``image_pixels`` = width * height. An unreadable file gives one marker row with ``colour`` null,
zero counts and the reason, so the list of rejected files needs no second decode.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pixelstats.functions.colour import QUANTISE_MASK
from pixelstats.jvm import COUNT_FUNCTION, DECODE_FUNCTION
from pixelstats.session import prepare
from pixelstats.sources.corpus import rebalance_images

EXACT_MASK = 0xFFFFFF

# Channel layouts of the ``layout`` column fed to the kernels.
LAYOUT_RGB = 0  # decoder output: R, G, B
LAYOUT_GREY = 1  # one grey byte
LAYOUT_BGR = 3  # blue, green, red
LAYOUT_BGRA = 4  # blue, green, red, alpha

HISTOGRAM_SCHEMA = StructType(
    [
        StructField("image_path", StringType(), False),
        StructField("colour", IntegerType(), True),
        StructField("pixel_count", LongType(), False),
        StructField("image_pixels", LongType(), False),
        StructField("reason", StringType(), True),
    ]
)

PIXEL_SCHEMA = StructType(
    [
        StructField("image_path", StringType(), False),
        StructField("x", IntegerType(), False),
        StructField("y", IntegerType(), False),
        StructField("r", IntegerType(), False),
        StructField("g", IntegerType(), False),
        StructField("b", IntegerType(), False),
    ]
)

_FLUSH_ROWS = 1 << 17


def rgb_channels(data: bytes, layout: int) -> np.ndarray:
    """An (n, 3) uint8 view of R, G, B for one image in the given layout."""
    raw = np.frombuffer(data, dtype=np.uint8)
    if layout == LAYOUT_RGB:
        return raw.reshape(-1, 3)
    if layout == LAYOUT_GREY:
        return np.repeat(raw[:, None], 3, axis=1)
    if layout == LAYOUT_BGR:
        return raw.reshape(-1, 3)[:, ::-1]
    if layout == LAYOUT_BGRA:
        return raw.reshape(-1, 4)[:, 2::-1]
    raise ValueError(f"unknown channel layout {layout}")


def packed_colours(data: bytes, layout: int) -> np.ndarray:
    """Packed r * 65536 + g * 256 + b for every pixel, as uint32."""
    px = rgb_channels(data, layout).astype(np.uint32)
    return (px[:, 0] << 16) | (px[:, 1] << 8) | px[:, 2]


def count_colours(data: bytes, layout: int, mask: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct masked colours of one image, ascending, and their pixel counts."""
    if mask == QUANTISE_MASK:
        px = rgb_channels(data, layout)
        index = (
            ((px[:, 0] >> 4).astype(np.uint16) << 8)
            | ((px[:, 1] >> 4).astype(np.uint16) << 4)
            | (px[:, 2] >> 4).astype(np.uint16)
        )
        counts = np.bincount(index, minlength=4096)
        present = np.flatnonzero(counts)
        colours = ((present >> 8) << 20) | (((present >> 4) & 15) << 12) | ((present & 15) << 4)
        return colours.astype(np.int32), counts[present].astype(np.int64)
    colours, counts = np.unique(packed_colours(data, layout) & np.uint32(mask), return_counts=True)
    return colours.astype(np.int32), counts.astype(np.int64)


def histogram_batches(mask: int, carry: tuple[str, ...] = ()):
    """mapInArrow kernel: (image_path, data, layout, reason, *carry) -> histogram batches.

    ``carry`` names per-image columns copied onto every output row of the image (taken from the
    input batch by index, so their types pass through unchanged).
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("image_path")
            datas = batch.column("data")
            layouts = batch.column("layout").to_pylist()
            reasons = batch.column("reason").to_pylist()
            parts = {"idx": [], "colour": [], "count": [], "total": [], "reason": []}
            rows = 0

            def emit():
                idx = pa.array(np.concatenate(parts["idx"]).astype(np.int64))
                arrays = [
                    paths.take(idx),
                    pa.array(np.concatenate(parts["colour"]), pa.int32(),
                             mask=np.concatenate(parts["reason_mask"])),
                    pa.array(np.concatenate(parts["count"]), pa.int64()),
                    pa.array(np.concatenate(parts["total"]), pa.int64()),
                    pa.array([r for chunk in parts["reason"] for r in chunk], pa.string()),
                ] + [batch.column(c).take(idx) for c in carry]
                names = ["image_path", "colour", "pixel_count", "image_pixels", "reason", *carry]
                return pa.RecordBatch.from_arrays(arrays, names=names)

            parts["reason_mask"] = []
            for i in range(batch.num_rows):
                data = datas[i].as_buffer()
                if data is None or reasons[i] is not None:
                    parts["idx"].append(np.array([i]))
                    parts["colour"].append(np.zeros(1, np.int32))
                    parts["reason_mask"].append(np.ones(1, bool))
                    parts["count"].append(np.zeros(1, np.int64))
                    parts["total"].append(np.zeros(1, np.int64))
                    parts["reason"].append([reasons[i] or "no pixels"])
                    rows += 1
                else:
                    colours, counts = count_colours(data, layouts[i], mask)
                    n = len(colours)
                    parts["idx"].append(np.full(n, i))
                    parts["colour"].append(colours)
                    parts["reason_mask"].append(np.zeros(n, bool))
                    parts["count"].append(counts)
                    parts["total"].append(np.full(n, int(counts.sum()), np.int64))
                    parts["reason"].append([None] * n)
                    rows += n
                if rows >= _FLUSH_ROWS:
                    yield emit()
                    parts = {k: [] for k in parts}
                    rows = 0
            if rows:
                yield emit()

    return kernel


def pixel_rows_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow kernel: (image_path, data, layout, width) -> one row per pixel."""
    schema = pa.schema([pa.field(f.name, pa.string() if f.name == "image_path" else pa.int32(),
                                 False) for f in PIXEL_SCHEMA.fields])
    for batch in batches:
        paths = batch.column("image_path").to_pylist()
        datas = batch.column("data")
        layouts = batch.column("layout").to_pylist()
        widths = batch.column("width").to_pylist()
        for i, path in enumerate(paths):
            px = rgb_channels(datas[i].as_buffer(), layouts[i]).astype(np.int32)
            n = px.shape[0]
            w = widths[i]
            # Emit large images in slices so no batch grows without bound.
            for start in range(0, n, _FLUSH_ROWS):
                stop = min(n, start + _FLUSH_ROWS)
                pos = np.arange(start, stop, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path] * (stop - start), pa.string()),
                        pa.array(pos % w),
                        pa.array(pos // w),
                        pa.array(px[start:stop, 0]),
                        pa.array(px[start:stop, 1]),
                        pa.array(px[start:stop, 2]),
                    ],
                    schema=schema,
                )


def once(call: str) -> Column:
    """The result of a costly function call, computed once however often it is used later.

    Catalyst copies a plain expression into every filter and projection that uses it, but not one
    that a generator yields.
    """
    return F.explode(F.array(F.expr(call)))


def counted_images(
    corpus: DataFrame, quantise: bool = True, carry: tuple[str, ...] = (),
    function: str = COUNT_FUNCTION,
) -> DataFrame:
    """Decode and count each file once: image_path, format, width, height, reason, and the arrays
    ``colours`` (packed, ascending) and ``pixels``, with the ``carry`` columns unchanged."""
    prepare(corpus.sparkSession)
    files = rebalance_images(corpus.select("image_path", "content", *carry))
    call = f"{function}(content, {str(quantise).lower()})"
    return files.select("image_path", *carry, once(call).alias("d")).select(
        "image_path", *carry, "d.*")


def decoded_pixels(corpus: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode ``content`` in the JVM: image_path, data (RGB bytes), layout, width, height,
    format, reason, and the ``carry`` columns unchanged."""
    prepare(corpus.sparkSession)
    files = rebalance_images(corpus.select("image_path", "content", *carry))
    return files.select("image_path", once(f"{DECODE_FUNCTION}(content)").alias("d"), *carry).select(
        *carry,
        "image_path",
        F.col("d.rgb").alias("data"),
        F.lit(LAYOUT_RGB).alias("layout"),
        F.col("d.width").alias("width"),
        F.col("d.height").alias("height"),
        F.col("d.format").alias("format"),
        F.col("d.reason").alias("reason"),
    )


def raster_pixels(rasters: DataFrame) -> DataFrame:
    """Valid rows of a decoded-raster table in the same shape as :func:`decoded_pixels`.

    A row is valid when width and height are at least 1, it has 1, 3 or 4 channels and data
    holds exactly height * width * channels bytes. Invalid rows are dropped here.
    """
    from pixelstats.functions.paths import uri_to_path

    valid = (
        (F.col("width") >= 1)
        & (F.col("height") >= 1)
        & F.col("n_channels").isin(1, 3, 4)
        & (
            F.octet_length("data").cast("bigint")
            == F.col("width").cast("bigint") * F.col("height") * F.col("n_channels")
        )
    )
    return rasters.where(valid).select(
        uri_to_path("origin").alias("image_path"),
        "data",
        F.col("n_channels").alias("layout"),
        "width",
        "height",
        F.lit(None).cast("string").alias("format"),
        F.lit(None).cast("string").alias("reason"),
    )


def histogram_of(
    pixels: DataFrame, quantise: bool = True, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Histogram rows (see module doc) of a :func:`decoded_pixels`-shaped DataFrame.

    ``carry`` lists per-image columns of ``pixels`` to repeat on every histogram row.
    """
    prepare(pixels.sparkSession)
    mask = QUANTISE_MASK if quantise else EXACT_MASK
    schema = StructType(HISTOGRAM_SCHEMA.fields + [pixels.schema[c] for c in carry])
    return pixels.select("image_path", "data", "layout", "reason", *carry).mapInArrow(
        histogram_batches(mask, tuple(carry)), schema
    )


def colour_histogram(
    corpus: DataFrame, quantise: bool = True, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Histogram rows of a corpus (``image_path``, ``content``, ``*carry``), rejects included."""
    images = counted_images(corpus, quantise, carry)
    per_colour = F.inline_outer(F.arrays_zip("colours", "pixels")).alias("colour", "pixel_count")
    total = F.coalesce(F.col("width").cast("bigint") * F.col("height"), F.lit(0).cast("bigint"))
    return images.select("image_path", total.alias("image_pixels"), "reason", *carry,
                         per_colour).select(
        "image_path", "colour", F.coalesce("pixel_count", F.lit(0)).alias("pixel_count"),
        "image_pixels", "reason", *carry)


def readable(histogram: DataFrame) -> DataFrame:
    """Only the colour rows of readable images: image_path, colour, pixel_count, image_pixels."""
    return histogram.where(F.col("reason").isNull()).drop("reason")


def pixel_rows(pixels: DataFrame) -> DataFrame:
    """One row per pixel: image_path, x, y, r, g, b."""
    prepare(pixels.sparkSession)
    return pixels.select("image_path", "data", "layout", "width").mapInArrow(
        pixel_rows_batches, PIXEL_SCHEMA
    )


IMAGE_STATS_SCHEMA = StructType(
    [
        StructField("image_path", StringType(), False),
        StructField("width", IntegerType(), False),
        StructField("height", IntegerType(), False),
        StructField("pixel_count", LongType(), False),
        StructField("r_sum", LongType(), False),
        StructField("g_sum", LongType(), False),
        StructField("b_sum", LongType(), False),
        StructField("exact_colours", LongType(), False),
        StructField("quantised_colours", LongType(), False),
        StructField("greyscale", StringType(), False),
        StructField("grey_shades", LongType(), True),
    ]
)


def image_stats_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow kernel: per-image channel sums, distinct colours and greyness in one pass."""
    kinds = {"image_path": pa.string(), "greyscale": pa.string(), "width": pa.int32(),
             "height": pa.int32()}
    schema = pa.schema([pa.field(f.name, kinds.get(f.name, pa.int64()), f.nullable)
                        for f in IMAGE_STATS_SCHEMA.fields])
    for batch in batches:
        paths = batch.column("image_path").to_pylist()
        datas = batch.column("data")
        layouts = batch.column("layout").to_pylist()
        reasons = batch.column("reason").to_pylist()
        widths = batch.column("width").to_pylist()
        heights = batch.column("height").to_pylist()
        rows = {f.name: [] for f in IMAGE_STATS_SCHEMA.fields}
        for i, path in enumerate(paths):
            if reasons[i] is not None or datas[i].as_buffer() is None:
                continue
            px = rgb_channels(datas[i].as_buffer(), layouts[i])
            sums = px.sum(axis=0, dtype=np.int64)
            packed = packed_colours(datas[i].as_buffer(), layouts[i])
            exact = np.unique(packed)
            quantised = np.unique(exact & np.uint32(QUANTISE_MASK))
            grey = bool(np.all((px[:, 0] == px[:, 1]) & (px[:, 1] == px[:, 2])))
            rows["image_path"].append(path)
            rows["width"].append(widths[i])
            rows["height"].append(heights[i])
            rows["pixel_count"].append(int(px.shape[0]))
            rows["r_sum"].append(int(sums[0]))
            rows["g_sum"].append(int(sums[1]))
            rows["b_sum"].append(int(sums[2]))
            rows["exact_colours"].append(int(len(exact)))
            rows["quantised_colours"].append(int(len(quantised)))
            rows["greyscale"].append("true" if grey else "false")
            rows["grey_shades"].append(int(len(exact)) if grey else None)
        yield pa.RecordBatch.from_pydict(rows, schema=schema)


def image_stats(pixels: DataFrame) -> DataFrame:
    """Per readable image: pixel_count, r/g/b sums, exact and quantised colour counts, greyness."""
    prepare(pixels.sparkSession)
    stats = pixels.select("image_path", "data", "layout", "reason", "width", "height").mapInArrow(
        image_stats_batches, IMAGE_STATS_SCHEMA
    )
    return stats.withColumn("greyscale", F.col("greyscale") == F.lit("true"))


def histogram_from_detailed(detailed: DataFrame) -> DataFrame:
    """Histogram rows from a stored ``detailed_colours`` table, so analytics need no new decode.

    The packed colour is parsed back from ``hex_colour`` and each image's total is the sum of
    its rows (one image's rows are at most 4,096 when quantised, so the per-image window is
    bounded).
    """
    from pyspark.sql import Window

    per_image = Window.partitionBy("image_path")
    return detailed.select(
        "image_path",
        F.conv(F.substring("hex_colour", 2, 6), 16, 10).cast("int").alias("colour"),
        F.col("pixel_count").cast("bigint").alias("pixel_count"),
        F.sum("pixel_count").over(per_image).cast("bigint").alias("image_pixels"),
        F.lit(None).cast("string").alias("reason"),
    )

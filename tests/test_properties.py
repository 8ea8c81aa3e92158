"""Property tests of the pixel kernels, and plan checks of the flagship query."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelstats.functions.colour import QUANTISE_MASK
from pixelstats.operators.histogram import (
    EXACT_MASK,
    LAYOUT_BGR,
    LAYOUT_BGRA,
    LAYOUT_GREY,
    LAYOUT_RGB,
    count_colours,
    rgb_channels,
)

pixels = st.lists(st.tuples(st.integers(0, 255), st.integers(0, 255), st.integers(0, 255)),
                  min_size=1, max_size=300)


def _naive(px, mask):
    counts = {}
    for r, g, b in px:
        c = ((r << 16) | (g << 8) | b) & mask
        counts[c] = counts.get(c, 0) + 1
    return counts


@settings(max_examples=200, deadline=None)
@given(pixels, st.sampled_from([QUANTISE_MASK, EXACT_MASK]))
def test_histogram_equals_counting_pixels(px, mask):
    data = bytes(v for p in px for v in p)
    colours, counts = count_colours(data, LAYOUT_RGB, mask)
    assert dict(zip(colours.tolist(), counts.tolist())) == _naive(px, mask)
    assert int(counts.sum()) == len(px)
    assert list(colours) == sorted(colours)


@settings(max_examples=100, deadline=None)
@given(pixels)
def test_quantising_twice_changes_nothing(px):
    once = _naive(px, QUANTISE_MASK)
    data = bytes(v for c in once for v in ((c >> 16) & 255, (c >> 8) & 255, c & 255))
    colours, _ = count_colours(data, LAYOUT_RGB, QUANTISE_MASK)
    assert set(colours.tolist()) == set(once)


@settings(max_examples=100, deadline=None)
@given(pixels)
def test_channel_layouts_agree(px):
    rgb = bytes(v for p in px for v in p)
    bgr = bytes(v for r, g, b in px for v in (b, g, r))
    bgra = bytes(v for r, g, b in px for v in (b, g, r, 7))
    want = rgb_channels(rgb, LAYOUT_RGB)
    assert np.array_equal(rgb_channels(bgr, LAYOUT_BGR), want)
    assert np.array_equal(rgb_channels(bgra, LAYOUT_BGRA), want)
    grey = bytes(p[0] for p in px)
    assert np.array_equal(rgb_channels(grey, LAYOUT_GREY),
                          np.array([[p[0]] * 3 for p in px], dtype=np.uint8))


def test_flagship_plan_scans_and_decodes_once(spark, sf001):
    from pixelstats.plans import image_jobs as J

    df = J.top_colours_report(spark, sf001)
    df.collect()
    final = _final_plan(df._jdf.queryExecution().executedPlan().toString())
    assert len(re.findall(r"pixelstats_count\(", final)) == 1, final
    assert "Arrow" not in final and "Python" not in final  # no raster leaves the JVM
    assert len(re.findall(r"FileScan parquet", final)) == 1, final
    assert "ReusedExchange" in final


def _final_plan(text: str) -> str:
    """The executed plan without the 'Initial Plan' subtrees adaptive execution also prints."""
    kept, skip_deeper = [], None
    for line in text.splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if skip_deeper is not None and indent > skip_deeper:
            continue
        skip_deeper = None
        if "== Initial Plan ==" in line:
            skip_deeper = indent
            continue
        kept.append(line)
    return "\n".join(kept)


def test_listing_scan_reads_only_paths(spark, sf001):
    from pixelstats.plans import image_jobs as J

    plan = J.discover_images(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<path:string>" in plan


def test_partitioning_does_not_change_results(spark, sf001):
    from pyspark.sql import functions as F

    from pixelstats.operators.coverage import colour_coverage
    from pixelstats.operators.histogram import colour_histogram
    from pixelstats.plans.image_jobs import corpus

    files = corpus(spark, sf001).select("image_path", "content")
    one = colour_coverage(colour_histogram(files.coalesce(1))).collect()
    many = colour_coverage(colour_histogram(files.repartition(13, F.col("image_path")))).collect()
    assert sorted(one) == sorted(many)

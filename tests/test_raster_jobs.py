"""Raster jobs against reference SQL evaluated by DuckDB on the same table."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duckdb_rows
from pixelstats.plans import raster_jobs as R

CASES = [
    (R.rasters_colour_coverage, R.RASTERS_COLOUR_COVERAGE_SQL),
    (R.hex_colour, R.RASTER_HEX_COLOURS_SQL),
    (R.rgb_label, R.RASTER_RGB_LABELS_SQL),
    (R.normalise_rgb, R.RASTER_CHANNEL_SUMS_SQL),
    (R.image_pixels, R.RASTER_PIXEL_ROWS_SQL),
    (R.quantise_colours, R.RASTER_QUANTISED_PIXEL_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duckdb_rows(sf001, sql))


def test_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same_rows(
        R.rasters_colour_coverage(spark, odd).collect(),
        duckdb_rows(odd, R.RASTERS_COLOUR_COVERAGE_SQL),
    )


def test_coverage_label_rounds_half_even_on_binary_value(spark):
    from pyspark.sql import functions as F

    from pixelstats.functions.colour import coverage_label

    df = spark.createDataFrame([(6.25,), (0.35,), (0.05,), (12.0,), (0.0,), (100.0,)], ["p"])
    got = [r[0] for r in df.select(coverage_label(F.col("p"))).collect()]
    assert got == ["6.2%", "0.3%", "0.1%", "12.0%", "0.0%", "100.0%"]


def test_quantise_laws(spark, sf001):
    px = R.quantise_colours(spark, sf001)
    bad = px.where("r % 16 <> 0 OR g % 16 <> 0 OR b % 16 <> 0 OR r > 240 OR g > 240 OR b > 240")
    assert bad.count() == 0

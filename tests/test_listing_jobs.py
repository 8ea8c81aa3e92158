"""Listing-level jobs (no decoding) against reference SQL evaluated by DuckDB."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duckdb_rows
from pixelstats.plans import image_jobs as J
from pixelstats.plans import image_stats as S

CASES = [
    (J.discover_images, J.DISCOVER_IMAGES_SQL),
    (J.read_image_bytes, J.READ_IMAGE_BYTES_SQL),
    (S.duplicate_content_files, S.DUPLICATE_CONTENT_FILES_SQL),
]


def _bytes(rows):
    return [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(_bytes(job(spark, d).collect()), _bytes(duckdb_rows(d, sql)))

"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("image_files", "file_events", "image_manifest", "image_specs", "rasters", "image_labels")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_rows, expected_rows, rel=1e-9):
    got = sorted((tuple(r) for r in spark_rows), key=_key)
    want = sorted((tuple(r) for r in expected_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=rel,
                                                                        abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)

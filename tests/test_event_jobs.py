"""Batch event jobs against reference SQL evaluated by DuckDB."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duckdb_rows
from pixelstats.operators import events as ev
from pixelstats.plans import event_jobs as E


def _changes_per_hour(spark, d):
    return ev.changes_per_hour(E.file_events(spark, d))


def _current_file_set(spark, d):
    return ev.current_file_set(E.file_events(spark, d))


def _dedupe(spark, d):
    return ev.first_copies(E.file_events(spark, d))


CASES = [
    (E.late_events, E.LATE_EVENTS_SQL),
    (E.busiest_paths, E.BUSIEST_PATHS_SQL),
    (E.corpus_as_of, E.CORPUS_AS_OF_SQL),
    (E.short_lived_uploads, E.SHORT_LIVED_UPLOADS_SQL),
    (E.daily_collection_activity, E.DAILY_COLLECTION_ACTIVITY_SQL),
    (E.reconcile_listing_with_events, E.RECONCILE_LISTING_WITH_EVENTS_SQL),
    (E.storage_history, E.STORAGE_HISTORY_SQL),
    (_changes_per_hour, E.FILE_CHANGES_PER_HOUR_SQL),
    (_current_file_set, E.CURRENT_FILE_SET_SQL),
    (_dedupe, E.DEDUPED_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d).collect(), duckdb_rows(d, sql))


def test_storage_history_ends_with_the_current_files(spark, sf001):
    from pyspark.sql import functions as F

    from pixelstats.functions.paths import collection_of

    last = E.storage_history(spark, sf001).groupBy("collection").agg(
        F.max_by(F.struct("live_files", "live_bytes"), "day").alias("x")).select("collection", "x.*")
    now = _current_file_set(spark, sf001).groupBy(collection_of("path").alias("collection")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("b"))
    want = {r.collection: (r.n, r.b) for r in now.collect() if r.collection}
    got = {r.collection: (r.live_files, r.live_bytes) for r in last.collect()}
    assert {c: x for c, x in got.items() if x != (0, 0)} == want

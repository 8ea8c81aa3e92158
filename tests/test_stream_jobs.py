"""Streaming jobs: final state against reference SQL, and resuming after a stop."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows, duckdb_rows
from pixelstats.plans import event_jobs as E
from pixelstats.plans import stream_jobs as S

CASES = [
    (S.dedupe_file_events, E.DEDUPED_EVENTS_SQL),
    (S.current_file_set, E.CURRENT_FILE_SET_SQL),
    (S.file_changes_per_hour, E.FILE_CHANGES_PER_HOUR_SQL),
    (S.upload_sessions, E.UPLOAD_SESSIONS_SQL),
    (S.ingest_file_events, S.INGESTED_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_state_matches_reference_sql(spark, data_root, scratch, folder, job, sql):
    d = f"{data_root}/{folder}"
    got = job(spark, d, output=os.path.join(scratch, "out"))
    assert_same_rows(got.collect(), duckdb_rows(d, sql))


def test_resume_after_stop_counts_each_event_once(spark, sf001, scratch):
    """Feed the notifications in two files, stopping between them, and compare with one pass."""
    from pyspark.sql import functions as F

    events = spark.read.parquet(f"{sf001}/file_events.parquet")
    ordered = events.withColumn("_us", F.unix_micros(F.col("received_at").cast("timestamp")))
    middle = ordered.approxQuantile("_us", [0.5], 0.0)[0]
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    first = ordered.where(F.col("_us") <= middle).drop("_us")
    second = ordered.where(F.col("_us") > middle).drop("_us")
    first.coalesce(1).write.parquet(os.path.join(scratch, "part1"))
    second.coalesce(1).write.parquet(os.path.join(scratch, "part2"))

    def move_parts(name):
        folder = os.path.join(scratch, name)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(source, f"{name}-{f}"))

    from pixelstats.streaming.events import current_events, hourly_changes, run_event_ingest

    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    move_parts("part1")
    run_event_ingest(spark, source, out, ckpt, well_formed_only=False)
    move_parts("part2")
    run_event_ingest(spark, source, out, ckpt, well_formed_only=False)
    run_event_ingest(spark, source, out, ckpt, well_formed_only=False)
    assert_same_rows(hourly_changes(spark, out).collect(),
                     duckdb_rows(sf001, E.FILE_CHANGES_PER_HOUR_SQL))
    got = current_events(spark, out)
    assert_same_rows(got.collect(), duckdb_rows(sf001, E.DEDUPED_EVENTS_SQL))
    from pixelstats.streaming.events import current_paths

    live = current_paths(spark, out).where("last_action <> 'deleted'").select(
        "path", "last_action", "last_event_time", "size_bytes", "n_events")
    assert_same_rows(live.collect(), duckdb_rows(sf001, E.CURRENT_FILE_SET_SQL))


def _live_corpus_coverage(spark, tables_dir):
    """Batch version: coverage over live, listed, name-rule paths with their listed content."""
    from pixelstats.operators import coverage as cov
    from pixelstats.operators import events as ev
    from pixelstats.operators.histogram import colour_histogram
    from pixelstats.sources.corpus import corpus_files

    live = ev.current_file_set(spark.read.parquet(f"{tables_dir}/file_events.parquet"))
    files = corpus_files(spark.read.parquet(f"{tables_dir}/image_files.parquet").join(
        live.select("path"), "path", "left_semi"))
    hist = colour_histogram(files.select("image_path", "content"))
    return cov.colour_coverage(hist), cov.detailed_colours(hist)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_analysis_equals_batch_over_live_corpus(spark, data_root, scratch, folder):
    d = f"{data_root}/{folder}"
    out = os.path.join(scratch, "out")
    got = S.incremental_colour_analysis(spark, d, output=out)
    want, want_detailed = _live_corpus_coverage(spark, d)
    assert_same_rows(got.collect(), want.collect())
    detailed = S.stream_detailed_colours_upsert(spark, d, output=out)
    assert_same_rows(detailed.collect(), want_detailed.collect())


def test_incremental_analysis_resumes_without_double_counting(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from pixelstats.streaming.colours import current_global, run_incremental_analysis

    events = spark.read.parquet(f"{sf001}/file_events.parquet")
    ordered = events.withColumn("_us", F.unix_micros(F.col("received_at").cast("timestamp")))
    middle = ordered.approxQuantile("_us", [0.5], 0.0)[0]
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for name, part in (("part1", ordered.where(F.col("_us") <= middle)),
                       ("part2", ordered.where(F.col("_us") > middle))):
        part.drop("_us").coalesce(1).write.parquet(os.path.join(scratch, name))
    listing = spark.read.parquet(f"{sf001}/image_files.parquet")
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    for name in ("part1", "part2"):
        folder = os.path.join(scratch, name)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(source, f"{name}-{f}"))
        run_incremental_analysis(spark, source, listing, out, ckpt)
    run_incremental_analysis(spark, source, listing, out, ckpt)
    want, _ = _live_corpus_coverage(spark, sf001)
    assert_same_rows(current_global(spark, out).collect(), want.collect())


def test_problems_end_with_the_file_or_its_repair(spark, scratch):
    """Made-up notifications: a missing file is deleted later, a broken one is repaired."""
    import datetime as dt

    from test_image_jobs import RGB, TRUNCATED

    from pixelstats.streaming.colours import current_global, current_problems
    from pixelstats.streaming.colours import run_incremental_analysis as run
    from pixelstats.streaming.events import FILE_EVENTS_SCHEMA

    source, out, ckpt = (os.path.join(scratch, x) for x in ("source", "out", "ckpt"))
    seen = []

    def step(number, files, events):
        at = dt.datetime(2026, 4, 1 + number)
        rows = [(10 * number + i, f"/mnt/corpus/a/{p}.png", a, at, at, 1)
                for i, (p, a) in enumerate(events)]
        spark.createDataFrame(rows, FILE_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        listing = spark.createDataFrame(
            [(f"/mnt/corpus/a/{p}.png", bytearray(c)) for p, c in files.items()],
            "path string, content binary")
        run(spark, source, listing, out, ckpt)
        seen.append(({r.path[-5] for r in current_problems(spark, out).collect()},
                     sum(r.total_pixel_count for r in current_global(spark, out).collect())))

    step(0, {"b": TRUNCATED, "c": RGB}, [("a", "created"), ("b", "created"), ("c", "created")])
    step(1, {"b": RGB, "c": RGB}, [("a", "deleted"), ("b", "modified")])
    step(2, {"b": RGB}, [("c", "deleted")])
    assert seen == [({"a", "b"}, 2), (set(), 4), (set(), 2)]


def test_hourly_coverage_ends_at_the_live_corpus(spark, sf001, scratch):
    series = S.stream_corpus_coverage_by_hour(spark, sf001, output=os.path.join(scratch, "o"))
    rows = series.orderBy("hour_start").collect()
    want, _ = _live_corpus_coverage(spark, sf001)
    coverage = sorted(want.collect(), key=lambda r: (-r.total_pixel_count, r.hex_colour))
    last = rows[-1]
    assert last.live_pixels == sum(r.total_pixel_count for r in coverage)
    assert last.top_colour == coverage[0].hex_colour
    assert last.top_colour_pixels == coverage[0].total_pixel_count
    assert all(r.live_pixels >= r.top_colour_pixels >= 0 for r in rows)


def test_sessions_do_not_depend_on_order_or_stops(spark, sf001, scratch):
    """The same notifications in three files in random order, read one by one with a stop between."""
    from pyspark.sql import functions as F

    from pixelstats.streaming.sessions import current_sessions, run_upload_sessions

    events = spark.read.parquet(f"{sf001}/file_events.parquet")
    source, out, ckpt = (os.path.join(scratch, x) for x in ("source", "out", "ckpt"))
    for part in range(3):
        (events.where(F.pmod(F.hash("event_id", "received_at"), F.lit(3)) == part)
         .orderBy(F.xxhash64("event_id", "received_at")).coalesce(1)
         .write.mode("append").parquet(source))
        run_upload_sessions(spark, source, out, ckpt)
    run_upload_sessions(spark, source, out, ckpt)
    assert_same_rows(current_sessions(spark, out).collect(), duckdb_rows(sf001, E.UPLOAD_SESSIONS_SQL))


def test_an_earlier_copy_in_a_later_batch_revises_its_event(spark, scratch):
    """Made-up notifications: copies of an event that differ, the first received coming last."""
    import datetime as dt

    from pixelstats.operators import events as ev
    from pixelstats.streaming import events as st

    def at(hour):
        return dt.datetime(2026, 4, 1) + dt.timedelta(hours=hour)

    batches = [
        [(1, "/a", "created", at(1), at(9), 1), (2, "/b", "created", at(2), at(9), 2),
         (3, "/c", "created", at(2), at(9), 3), (4, "/a", "deleted", at(30), at(31), None)],
        [(1, "/a", "created", at(1), at(12), 1),  # a later copy changes nothing
         (2, "/b", "Deleted", at(40), at(8), None),  # another action, hour and day
         (3, "/d", "created", at(2), at(8), 3),  # another path, so /c has no event left
         (4, "/a", "modified", at(30), at(30), 7)],
        [(5, "/c", "created", at(50), at(51), 5), (2, "/b", "modified", at(41), at(7), 9)],
    ]
    source, out, ckpt = (os.path.join(scratch, x) for x in ("source", "out", "ckpt"))
    for rows in batches:
        spark.createDataFrame(rows, st.FILE_EVENTS_SCHEMA).coalesce(1).write.mode(
            "append").parquet(source)
        st.run_event_ingest(spark, source, out, ckpt, well_formed_only=False)
        events = spark.read.parquet(source)
        live = st.current_paths(spark, out).where("last_action <> 'deleted'").select(
            "path", "last_action", "last_event_time", "size_bytes", "n_events")
        assert_same_rows(live.collect(), ev.current_file_set(events).collect())
        assert_same_rows(st.hourly_changes(spark, out).collect(),
                         ev.changes_per_hour(events).collect())

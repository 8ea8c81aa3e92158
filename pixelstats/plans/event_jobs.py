"""Jobs over the ``file_events`` change-notification table (batch views).

The streaming jobs in :mod:`pixelstats.streaming.events` maintain the same results incrementally;
these functions compute them over the whole table at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pixelstats.operators import events as ev
from pixelstats.sources.tables import FILE_EVENTS, IMAGE_FILES, read_table

# Moment used by corpus_as_of when none is given: the middle of the notification history.
DEFAULT_AS_OF = dt.datetime(2026, 5, 1, 0, 0, 0)


def file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILE_EVENTS)


def late_events(spark: SparkSession, tables_dir: str, max_delay_seconds: int = 600) -> DataFrame:
    return ev.late_events(file_events(spark, tables_dir), max_delay_seconds)


def busiest_paths(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ev.busiest_paths(file_events(spark, tables_dir), k)


def corpus_as_of(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    return ev.corpus_as_of(file_events(spark, tables_dir), as_of)


def short_lived_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.short_lived_uploads(file_events(spark, tables_dir))


def daily_collection_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.daily_collection_activity(file_events(spark, tables_dir))


def reconcile_listing_with_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = read_table(spark, tables_dir, IMAGE_FILES).select("path")
    return ev.reconcile_listing(file_events(spark, tables_dir), listing)


def storage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.storage_history(file_events(spark, tables_dir))


# Reference SQL (DuckDB dialect). Each event is its earliest-received copy.
FIRST_COPIES_SQL = """
SELECT event_id, path, lower(action) AS action, event_time, size_bytes,
       received_at AS first_received_at, copies
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn,
           count(*) OVER (PARTITION BY event_id) AS copies
    FROM file_events
) WHERE rn = 1
"""

DEDUPED_EVENTS_SQL = f"""
SELECT event_id, path, action, event_time, size_bytes, first_received_at, copies::BIGINT AS copies
FROM ({FIRST_COPIES_SQL})
"""

PATH_STATES_SQL = f"""
SELECT path, last_action, last_event_time, size_bytes, n_events FROM (
    SELECT path, action AS last_action, event_time AS last_event_time, size_bytes,
           count(*) OVER (PARTITION BY path) AS n_events,
           row_number() OVER (PARTITION BY path
                              ORDER BY event_time DESC, first_received_at DESC, event_id DESC) AS rn
    FROM ({FIRST_COPIES_SQL})
) WHERE rn = 1
"""

CURRENT_FILE_SET_SQL = f"""
SELECT path, last_action, last_event_time, size_bytes, n_events::BIGINT AS n_events
FROM ({PATH_STATES_SQL}) WHERE last_action <> 'deleted'
"""

LATE_EVENTS_SQL = f"""
SELECT event_id, path, event_time, first_received_at AS received_at,
       floor((epoch_us(first_received_at) - epoch_us(event_time)) / 1000000)::BIGINT AS delay_seconds
FROM ({FIRST_COPIES_SQL})
WHERE epoch_us(first_received_at) - epoch_us(event_time) > 600 * 1000000
"""

BUSIEST_PATHS_SQL = f"""
SELECT (row_number() OVER (ORDER BY changes DESC, path))::INTEGER AS rank,
       path, changes, first_event, last_event
FROM (
    SELECT path, count(*)::BIGINT AS changes, min(event_time) AS first_event,
           max(event_time) AS last_event
    FROM ({FIRST_COPIES_SQL}) GROUP BY path
)
ORDER BY changes DESC, path LIMIT 10
"""

CORPUS_AS_OF_SQL = f"""
SELECT path, event_time AS last_event_time, size_bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY path
                                 ORDER BY event_time DESC, first_received_at DESC, event_id DESC) AS rn
    FROM ({FIRST_COPIES_SQL}) WHERE event_time <= TIMESTAMP '2026-05-01 00:00:00'
) WHERE rn = 1 AND action <> 'deleted'
"""

SHORT_LIVED_UPLOADS_SQL = f"""
WITH e AS ({FIRST_COPIES_SQL}),
c AS (SELECT path, min(event_time) AS created_at FROM e WHERE action = 'created' GROUP BY path),
d AS (
    SELECT c.path, c.created_at, min(e.event_time) AS deleted_at
    FROM c JOIN e ON e.path = c.path
    WHERE e.action = 'deleted' AND e.event_time > c.created_at
    GROUP BY c.path, c.created_at
)
SELECT d.path, d.created_at, d.deleted_at,
       floor((epoch_us(d.deleted_at) - epoch_us(d.created_at)) / 1000000)::BIGINT AS lifetime_seconds,
       count(*)::BIGINT AS changes
FROM d JOIN e ON e.path = d.path AND e.event_time BETWEEN d.created_at AND d.deleted_at
GROUP BY ALL
"""

DAILY_COLLECTION_ACTIVITY_SQL = f"""
SELECT split_part(substr(path, 13), '/', 1) AS collection, event_time::DATE AS day,
       count(*) FILTER (WHERE action = 'created')::BIGINT AS created,
       count(*) FILTER (WHERE action = 'modified')::BIGINT AS modified,
       count(*) FILTER (WHERE action = 'deleted')::BIGINT AS deleted,
       coalesce(sum(size_bytes) FILTER (WHERE action IN ('created', 'modified')), 0)::BIGINT
           AS bytes_written
FROM ({FIRST_COPIES_SQL})
WHERE starts_with(path, '/mnt/corpus/')
GROUP BY ALL
"""

FILE_CHANGES_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       action, count(*)::BIGINT AS events, count(DISTINCT path)::BIGINT AS paths
FROM ({FIRST_COPIES_SQL})
GROUP BY ALL
"""

RECONCILE_LISTING_WITH_EVENTS_SQL = f"""
WITH s AS ({PATH_STATES_SQL}),
l AS (SELECT path FROM image_files),
j AS (
    SELECT coalesce(l.path, s.path) AS path, l.path IS NOT NULL AS in_listing,
           coalesce(s.last_action <> 'deleted', false) AS live, s.last_action
    FROM l FULL OUTER JOIN s ON l.path = s.path
)
SELECT path, in_listing, live, last_action FROM j WHERE in_listing <> live
"""

# Every day is rebuilt from all events before its end.
STORAGE_HISTORY_SQL = f"""
WITH e AS (
    SELECT *, split_part(substr(path, 13), '/', 1) AS collection FROM ({FIRST_COPIES_SQL})
    WHERE starts_with(path, '/mnt/corpus/')
),
d AS (SELECT DISTINCT collection, event_time::DATE AS day FROM e),
s AS (
    SELECT d.collection, d.day, e.action, e.size_bytes,
           row_number() OVER (PARTITION BY d.collection, d.day, e.path
                              ORDER BY event_time DESC, first_received_at DESC, event_id DESC) AS rn
    FROM d JOIN e ON e.collection = d.collection AND e.event_time < d.day + INTERVAL 1 DAY
)
SELECT collection, day, count(*) FILTER (WHERE action <> 'deleted')::BIGINT AS live_files,
       coalesce(sum(size_bytes) FILTER (WHERE action <> 'deleted'), 0)::BIGINT AS live_bytes
FROM s WHERE rn = 1 GROUP BY ALL
"""

# Sessions of uploads with less than 30 minutes between them.
UPLOAD_SESSIONS_SQL = f"""
WITH e AS (
    SELECT *, split_part(substr(path, 13), '/', 1) AS collection FROM ({FIRST_COPIES_SQL})
    WHERE starts_with(path, '/mnt/corpus/') AND action IN ('created', 'modified')
),
g AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE, true) AS starts
    FROM e WINDOW w AS (PARTITION BY collection ORDER BY event_time)
),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (
          PARTITION BY collection ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session FROM g)
SELECT collection, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*)::BIGINT AS uploads, count(DISTINCT path)::BIGINT AS files,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes_written
FROM n GROUP BY collection, session
"""

"""Time expressions over TIMESTAMP_NTZ columns holding UTC wall-clock time.

Working on the naive type keeps dates, months and differences independent of the session time
zone: nothing is shifted, and no daylight-saving change enters a duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The calendar date of a UTC timestamp."""
    return F.to_date(_col(ts).cast("timestamp_ntz"))


def utc_month(ts: Column | str) -> Column:
    """First day of the month of a UTC timestamp."""
    return F.trunc(utc_date(ts), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in whole seconds, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")

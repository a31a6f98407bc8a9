"""Time expressions: fixed run times, trailing windows, formats and the Monday replay start.

A run's clock is always an ``as_of`` argument (UTC), never read inside a
plan, so reruns of the same run are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output text formats used by the jobs, by name.
TIME_FORMATS = {
    "iso_seconds": "yyyy-MM-dd HH:mm:ss",
    "compact": "yyyyMMddHHmmss",
    "day_first": "dd/MM/yyyy",
    "batch_suffix": "yyyyMMdd_HHmmss",
    "day_first_time": "dd-MM-yyyy HH:mm:ss",
    "day": "yyyyMMdd",
    "micros": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    """A UTC-aware datetime from ISO text or a datetime (naive values are taken as UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def utc(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC time, independent of the session time zone."""
    return F.lit(as_datetime(value))


def relative_time(as_of: Column, days: int = 0, hours: int = 0, minutes: int = 0, snap_to_day: bool = False) -> Column:
    """``as_of`` minus a span, optionally snapped to the start of that day."""
    start = as_of - F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes), F.lit(0))
    return F.date_trunc("day", start) if snap_to_day else start


def format_time(ts: Column, style: str) -> Column:
    """Format a timestamp in one of :data:`TIME_FORMATS` (or a literal pattern)."""
    return F.date_format(ts, TIME_FORMATS.get(style, style))


def replay_start(as_of: dt.datetime, checkpoint: dt.datetime, replay: bool = True, days: int = 7) -> dt.datetime:
    """Start of an incremental window.

    On a Monday (with ``replay``) the window starts at the earlier of the
    checkpoint and midnight ``days`` days before ``as_of``'s date, to pick
    up late changes; otherwise at the checkpoint.  A checkpoint older than
    the replay start is never moved later.
    """
    as_of, checkpoint = as_datetime(as_of), as_datetime(checkpoint)
    if replay and as_of.weekday() == 0:
        midnight = as_of.replace(hour=0, minute=0, second=0, microsecond=0) - dt.timedelta(days=days)
        return min(checkpoint, midnight)
    return checkpoint


# Send-time text of the fixed run used by the registered jobs.
RUN_TIME_TEXT = "2025-06-30 12:00:00"


# Text time layouts read by the jobs, by name.
PARSE_FORMATS = {
    "iso_seconds": "yyyy-MM-dd HH:mm:ss",
    "search_time": "MM/dd/yyyy:HH:mm:ss",
    "alert_created": "MM/dd/yyyy HH:mm:ss",
}


def parse_time(text: Column, style: str = "iso_seconds") -> Column:
    """Text to timestamp in one of :data:`PARSE_FORMATS` (or a literal pattern); bad text gives NULL."""
    return F.try_to_timestamp(text, F.lit(PARSE_FORMATS.get(style, style)))


def filter_dates(ts: Column, lo: str, hi: str) -> Column:
    """Inclusive ``BETWEEN`` of two dates; the upper bound is midnight at the start of ``hi``."""
    return ts.between(F.to_timestamp(F.lit(lo)), F.to_timestamp(F.lit(hi)))

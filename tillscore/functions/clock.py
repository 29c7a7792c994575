"""Date and time arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, lit, trunc, weekday

from tillscore.settings import validate_hours

MINUTE = 60
HOUR = 60 * MINUTE
WEEK = 7 * 24 * HOUR
HOURS_PER_WEEK = 7 * 24

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_seconds(minutes: Column) -> Column:
    """Convert decimal minutes to seconds."""
    return minutes * float(MINUTE)


def in_hours(hour: Column, hours: Iterable[int]) -> Column:
    """Return whether the hour of the day is in `hours`, or false if it is null."""
    return coalesce(hour.isin(list(validate_hours(hours))), lit(False))


def to_calendar_date(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def to_week_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return trunc(to_calendar_date(timestamp), "week")


def hour_of_week(timestamp: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return weekday(to_calendar_date(timestamp)) * 24 + F.hour(timestamp)


def to_wall_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01 00:00."""
    return (timestamp - expr(_EPOCH)).cast("long")


def from_wall_seconds(seconds: Column) -> Column:
    """Convert wall-clock seconds to a timestamp. Inverse of `to_wall_seconds`."""
    return expr(_EPOCH) + seconds * interval(1)


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(to_wall_seconds(timestamp) / bucket_seconds)


def interval(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return expr(f"INTERVAL {int(seconds)} SECONDS")

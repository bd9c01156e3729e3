"""Helpers for history-server and event-log timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    unix_millis,
    when,
)

from shufflescope.functions.columns import floor_div

MS_PER_MINUTE = 60_000
MS_PER_DAY = 86_400_000

_GMT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}GMT\z"


def to_gmt_timestamp(text: Column) -> Column:
    """The instant written like ``2026-03-09T14:05:31.250GMT``; null for other text and impossible dates."""
    return when(text.rlike(_GMT_TIME_PATTERN), text.try_cast("timestamp_ltz"))


def format_gmt_timestamp(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as a string that :func:`to_gmt_timestamp` can parse."""
    ms_of_day = pmod(epoch_ms, lit(MS_PER_DAY))
    hour, minute, second = (
        floor(ms_of_day / unit_ms) % 60
        for unit_ms in (60 * MS_PER_MINUTE, MS_PER_MINUTE, 1000)
    )
    # Format manually because Spark's timestamp formatting depends on the session time zone.
    time_part = format_string(
        "T%02d:%02d:%02d.%03dGMT", hour, minute, second, ms_of_day % 1000
    )
    return concat(utc_day(epoch_ms).cast("string"), time_part)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with millisecond precision, or null if ``end`` precedes ``start``."""
    return when(end >= start, (unix_millis(end) - unix_millis(start)) / 1000)


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_ms, MS_PER_DAY).cast("int"))

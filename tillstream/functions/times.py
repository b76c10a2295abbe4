"""Timestamp parsing and date arithmetic. The session time zone must be UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    locate,
    timestamp_diff,
    timestamp_seconds,
    to_date,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_HOUR = 3_600_000_000

# A timestamp is a 64-bit count of microseconds.
_MAX_EPOCH_SECONDS = 2**63 // 1_000_000


def parse_time(text: Column | str) -> Column:
    """Parse an ISO 8601 string, defaulting to UTC if it has no time zone. Return null for invalid input.

    The string must start with a full date, because Spark would otherwise assign today's date to a time-only value.
    """
    starts_with_date = (locate("-", text) == 5) & (locate("-", text, 6) == 8)
    return when(starts_with_date, try_to_timestamp(text))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Out-of-range values return null instead of raising an error."""
    return when(
        seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        timestamp_seconds(seconds),
    )


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the full 24-hour periods (not calendar days) from `start` to `end`, truncated toward zero."""
    return timestamp_diff("DAY", start, end)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def period_number(timestamp: Column, hours: int) -> Column:
    """Return the index of the epoch-aligned, `hours`-wide bucket containing a timestamp, date or epoch second."""
    return floor(unix_seconds(timestamp.cast("timestamp")) / (hours * 3600))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")

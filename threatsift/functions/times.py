"""Strict timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.functions.text import keep_if_matches

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400

# Date and time formats used in the logs.
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_OF_DAY_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
ISO_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}T{TIME_OF_DAY_PATTERN}(?:Z|[+-]\d\d:\d\d)"
HTTP_TIMESTAMP_PATTERN = r"\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse `2025-03-01T09:05:01.5+07:00`. Return null for other formats or invalid timestamps."""
    return keep_if_matches(text, f"(?!0000){ISO_TIMESTAMP_PATTERN}").try_cast(
        "timestamp"
    )


def parse_http_timestamp(text: Column) -> Column:
    """Parse `01/Mar/2025:09:05:01 +0700`. Return null for other formats or invalid timestamps."""
    matched = keep_if_matches(text, f"(?!.{{7}}0000){HTTP_TIMESTAMP_PATTERN}")
    return F.try_to_timestamp(matched, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def combine_date_and_time(date: Column, time_of_day: Column) -> Column:
    """Build a timestamp from a date or date string and a UTC time such as `09:05:01.5`."""
    date_str = date.cast("string")
    return parse_iso_timestamp(F.concat(date_str, F.lit("T"), time_of_day, F.lit("Z")))


def periods_since_epoch(timestamp: Column, seconds: int) -> Column:
    """Count the whole periods of `seconds` between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_floor(timestamp: Column, seconds: int) -> Column:
    """Truncate the timestamp to the start of its UTC minute, hour or other period."""
    return F.timestamp_seconds(periods_since_epoch(timestamp, seconds) * seconds)


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format the timestamp in UTC, truncated to the second, e.g. `2025-03-01 09:05:01`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_utc_hour(timestamp: Column) -> Column:
    """Format the timestamp in UTC, truncated to the hour, e.g. `2025-03-01T09`."""
    return F.translate(
        F.substring_index(format_utc_timestamp(timestamp), ":", 1), " ", "T"
    )


def time_gap_exceeds(later: Column, earlier: Column, seconds: int) -> Column:
    """Check whether `later` is more than `seconds` after `earlier`, at microsecond precision."""
    return F.unix_micros(later) - F.unix_micros(earlier) > seconds * MICROS_PER_SECOND

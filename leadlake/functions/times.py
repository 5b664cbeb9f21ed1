"""Timestamp and date expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def parse_instant(text: Column) -> Column:
    """Parse a timestamp in the exact format 2025-03-22T10:05:00Z; anything else is null."""
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"), text.try_cast("timestamp")
    )


def parse_stamp(text: Column) -> Column:
    """Parse an ingestion timestamp in the exact format 2025-03-22 10:05:00; otherwise null."""
    utc_timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(rf"^{_DATE_PATTERN} {_TIME_PATTERN}\z"), utc_timestamp)


def parse_date(text: Column) -> Column:
    """Parse a date such as 2025-03-22, ignoring an optional ``T`` and time suffix."""
    return F.regexp_extract(F.trim(text), rf"^({_DATE_PATTERN})(?:T|\z)", 1).try_cast(
        "date"
    )


def format_stamp(instant: Column | str) -> Column:
    """Format an instant as an ingestion timestamp string."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket for a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(date, F.weekday(date))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY).cast("int")


def add_seconds(instant: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)

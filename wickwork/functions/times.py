"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

HOUR = 3_600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

START_OF_TIME = "0001-01-01"
END_OF_TIME = "9999-12-31 23:59:59.999999"


def to_epoch_micros(iso_string: str) -> int:
    """Parse an ISO date or timestamp to epoch microseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_string)
    elapsed = parsed.replace(tzinfo=parsed.tzinfo or UTC) - datetime.fromtimestamp(
        0, UTC
    )
    return elapsed // timedelta(microseconds=1)


def timestamp_literal(iso_string: str) -> Column:
    """Parse an ISO date or timestamp to a literal column, assuming UTC if it has no offset."""
    return timestamp_micros(lit(to_epoch_micros(iso_string)))


def in_range(time_column: str, start: str | None, end: str | None) -> Column:
    """Check that the timestamp is in ``[start, end)``. ``None`` leaves that side unbounded."""
    from_start = (
        lit(True) if start is None else col(time_column) >= timestamp_literal(start)
    )
    return (
        from_start
        if end is None
        else from_start & (col(time_column) < timestamp_literal(end))
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + _seconds_to_micros(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def bucket_start(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned bucket."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _seconds_to_micros(bucket_seconds)))


def overlapping_buckets(start: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the start times of the one or two buckets that a bucket-length interval overlaps.

    Joining on these turns a time-range join into an equi-join with few candidates per row.
    """
    start = col(start) if isinstance(start, str) else start
    first_bucket = bucket_start(start, bucket_seconds)
    both_buckets = array(first_bucket, add_seconds(first_bucket, bucket_seconds))
    return when(first_bucket == start, array(first_bucket)).otherwise(both_buckets)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    return trunc(utc_date(timestamp), "month")


def _seconds_to_micros(seconds: Column | int) -> Column:
    return lit(seconds).cast("long") * MICROS_PER_SECOND

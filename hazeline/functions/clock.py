"""Timestamp helpers that use epoch arithmetic to stay independent of the session time zone."""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    split,
    timestamp_seconds,
    try_make_timestamp_ltz,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = SECONDS_PER_HOUR * HOURS_PER_DAY


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def epoch_hour(instant: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return time_bucket(instant, SECONDS_PER_HOUR)


def start_of_epoch_hour(hour: Column) -> Column:
    """Convert an epoch hour to its start timestamp."""
    return timestamp_seconds(hour * SECONDS_PER_HOUR)


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return start_of_epoch_hour(epoch_hour(instant))


def utc_date(instant: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return pmod(epoch_hour(instant), lit(HOURS_PER_DAY))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def zone_or_utc(zone: Column) -> Column:
    """Return ``zone`` if it is an exact IANA name that Spark can resolve, otherwise UTC.

    Spark alone would also accept offsets and abbreviations, and fail on anything else.
    """
    is_iana = array_contains(split(lit(_iana_zone_names()), " "), zone)
    sample_ts_parts = [lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    is_resolvable = try_make_timestamp_ltz(*sample_ts_parts, zone).isNotNull()
    return when(is_iana & is_resolvable, zone).otherwise("UTC")


@functools.cache
def _iana_zone_names() -> str:
    return " ".join(sorted(zoneinfo.available_timezones()))

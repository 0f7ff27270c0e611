"""UTC calendar arithmetic that doesn't depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def end_of_utc_day(timestamp: Column | str) -> Column:
    """Return the first UTC midnight after the timestamp."""
    return F.timestamp_seconds(
        (F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`, negative if `end` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def shifted_time_sequence(
    timestamp: Column | str, start_offset: int, end_offset: int, step: int
) -> Column:
    """Return an array of timestamps from `start_offset` to `end_offset` inclusive, at most `step` seconds apart.

    Offsets are in seconds, relative to `timestamp` truncated to the second.
    """
    offsets = F.expr(
        f"array_append(sequence({start_offset}L, {end_offset}L, {step}L), {end_offset}L)"
    )
    return F.transform(
        offsets, lambda offset: F.timestamp_seconds(F.unix_seconds(timestamp) + offset)
    )

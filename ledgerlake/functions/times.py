"""Date and timestamp helpers. All assume the session time zone is UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    date_format,
    floor,
    lit,
    regexp_like,
    trunc,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    when,
)

# Date and timestamp formats shared by all feeds.
DATE_FORMAT = "dd-MM-yyyy"
TIME_FORMAT = "dd-MM-yyyy HH:mm"

UNKNOWN_MONTH = "unknown"

# Validating the format first keeps the result independent of the session's time parser policy.
_DATE_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4}\z"
_TIME_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4} \d\d:\d\d\z"


def as_utc(clock: datetime | None) -> datetime:
    """Convert `clock` to UTC, defaulting to the current time. Naive datetimes are assumed to be UTC."""
    if clock is None:
        return datetime.now(timezone.utc)
    return (
        clock.astimezone(timezone.utc)
        if clock.tzinfo
        else clock.replace(tzinfo=timezone.utc)
    )


def run_timestamp(clock: datetime | None) -> Column:
    """Return `clock` as a timestamp column, defaulting to the time of the query or streaming micro-batch."""
    return current_timestamp() if clock is None else lit(as_utc(clock))


def parse_date(text: Column | str) -> Column:
    """Parse a date, returning null if it is invalid or does not match `DATE_FORMAT` exactly."""
    return when(regexp_like(text, lit(_DATE_PATTERN)), try_to_date(text, DATE_FORMAT))


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp, returning null if it is invalid or does not match `TIME_FORMAT` exactly."""
    return when(
        regexp_like(text, lit(_TIME_PATTERN)), try_to_timestamp(text, lit(TIME_FORMAT))
    )


def month_start(timestamp: Column | str) -> Column:
    return trunc(timestamp, "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as a partition value such as "2024-07", or `UNKNOWN_MONTH` for a null timestamp."""
    return coalesce(date_format(timestamp, "yyyy-MM"), lit(UNKNOWN_MONTH))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole minutes from `start` to `end`, rounded toward negative infinity."""
    return floor((unix_micros(end) - unix_micros(start)) / 60_000_000)

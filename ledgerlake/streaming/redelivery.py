"""Deduplicate transactions redelivered in a later load, which full-row deduplication misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, unix_micros

from ledgerlake.feeds import LOAD_TIME, TRANSACTIONS
from ledgerlake.functions.times import parse_time
from ledgerlake.operators.cleaning import parse_time_column
from ledgerlake.operators.duplicates import (
    drop_duplicate_rows,
    drop_duplicates_within_watermark,
)

DEDUP_RETENTION_HOURS = 168


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Deduplicate records, ignoring the load timestamp. State grows with the number of distinct records."""
    return drop_duplicate_rows(raw, TRANSACTIONS.columns)


def deduplicate_on_time_records(
    raw: DataFrame, max_delay_hours: int = DEDUP_RETENTION_HOURS
) -> DataFrame:
    """Return the distinct records loaded within `max_delay_hours` of their event time, using bounded state.

    Loads must arrive in order, so that a record is evicted from state only when no on-time duplicate can follow.
    The extra minute of watermark delay keeps a record that arrives exactly at the cutoff.
    """
    on_time = parse_time_column(raw.where(_is_on_time(max_delay_hours)), "timestamp")
    return drop_duplicates_within_watermark(
        on_time, TRANSACTIONS.columns, "timestamp", f"{max_delay_hours} hours 1 minute"
    )


def get_rejected_records(
    raw: DataFrame, max_delay_hours: int = DEDUP_RETENTION_HOURS
) -> DataFrame:
    """Return the rows `deduplicate_on_time_records` rejects: late, dated after their load, or missing a timestamp."""
    return raw.where(~_is_on_time(max_delay_hours))


def _is_on_time(max_delay_hours: int) -> Column:
    delay_micros = unix_micros(LOAD_TIME) - unix_micros(parse_time("timestamp"))
    return coalesce(
        delay_micros.between(0, max_delay_hours * 3_600_000_000), lit(False)
    )

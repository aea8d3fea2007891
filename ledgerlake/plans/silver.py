"""Bronze-to-silver transformations, shared by batch and streaming jobs.

Deduplication compares the full raw row, including the load timestamp. A record redelivered in a later load is
therefore kept, as are rows that become identical only after cleaning. Use `plans.current` for one row per id.

Streaming deduplication keeps a hash of every row in state indefinitely, so no row is dropped as late data,
regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.operators.cleaning import (
    band_credit_score,
    fill_nulls,
    localize_load_time,
    lowercase_column,
    normalize_phone,
    parse_customer_dates,
    parse_time_column,
    split_address,
)
from ledgerlake.operators.duplicates import drop_duplicate_rows
from ledgerlake.rules import REPORTING_TIMEZONE


def clean_customers(bronze: DataFrame, zone: str = REPORTING_TIMEZONE) -> DataFrame:
    """Deduplicate customers, split addresses, fill nulls, parse dates, normalize phones and band credit scores.

    Nulls are filled before the later steps, so a null score counts as 0 ("very poor") and a null phone ends up empty.
    """
    return (
        drop_duplicate_rows(bronze)
        .transform(split_address)
        .transform(fill_nulls)
        .transform(parse_customer_dates)
        .transform(normalize_phone)
        .transform(band_credit_score)
        .transform(localize_load_time, zone)
    )


def clean_transactions(
    bronze: DataFrame, zone: str = REPORTING_TIMEZONE, *, fill: bool = False
) -> DataFrame:
    """Deduplicate and standardize transactions. Nulls are preserved unless `fill` is set, which fills them first."""
    return standardize_transactions(
        drop_duplicate_rows(fill_nulls(bronze) if fill else bronze), zone
    )


def standardize_transactions(
    bronze: DataFrame, zone: str = REPORTING_TIMEZONE
) -> DataFrame:
    """Parse the event time, lowercase the channel and localize the load timestamp."""
    return (
        bronze.transform(parse_time_column, "timestamp")
        .transform(lowercase_column, "channel")
        .transform(localize_load_time, zone)
    )


def clean_branches(bronze: DataFrame, zone: str = REPORTING_TIMEZONE) -> DataFrame:
    """Deduplicate branches, fill nulls and localize the load timestamp."""
    return (
        drop_duplicate_rows(bronze)
        .transform(fill_nulls)
        .transform(localize_load_time, zone)
    )

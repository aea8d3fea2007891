"""Row-level cleaning transformations. All support batch and streaming DataFrames, and none requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_utc_timestamp, lower

from ledgerlake.feeds import LOAD_TIME, LOCAL_LOAD_TIME
from ledgerlake.functions.customers import credit_band, parse_address_by_position
from ledgerlake.functions.text import digits_only
from ledgerlake.functions.times import run_timestamp, parse_date, parse_time
from ledgerlake.rules import REPORTING_TIMEZONE

# Placeholder for null strings in the silver layer.
MISSING_TEXT = "Unknown"


def add_load_timestamp(rows: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add the load timestamp, using `clock` if given and the current time otherwise."""
    return rows.withColumn(LOAD_TIME, run_timestamp(clock))


def convert_to_timezone(
    rows: DataFrame,
    column: str,
    zone: str = REPORTING_TIMEZONE,
    output_col: str = LOCAL_LOAD_TIME,
) -> DataFrame:
    """Replace a UTC timestamp column with `output_col`, holding the local time in `zone`."""
    converted = rows.withColumn(output_col, from_utc_timestamp(column, zone))
    return converted if output_col == column else converted.drop(column)


def localize_load_time(rows: DataFrame, zone: str = REPORTING_TIMEZONE) -> DataFrame:
    return convert_to_timezone(rows, LOAD_TIME, zone)


def loaded_before(clock: datetime, zone: str = REPORTING_TIMEZONE) -> Column:
    """Return a predicate matching rows whose localized load time is before `clock`."""
    return col(LOCAL_LOAD_TIME) < from_utc_timestamp(run_timestamp(clock), zone)


def fill_nulls(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill null strings with `MISSING_TEXT` and null or NaN numbers with 0. Dates and timestamps stay null."""
    subset = None if columns is None else list(columns)
    return rows.fillna(MISSING_TEXT, subset).fillna(0, subset)


def parse_time_column(rows: DataFrame, column: str) -> DataFrame:
    """Parse a raw column into timestamps; unparseable values become null."""
    return rows.withColumn(column, parse_time(column))


def lowercase_column(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(column, lower(column))


def split_address(customers: DataFrame) -> DataFrame:
    """Add `city`, `state` and `zip_code` parsed from the address; missing components are null."""
    return customers.withColumns(parse_address_by_position("address"))


def parse_customer_dates(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {"join_date": parse_date("join_date"), "last_update": parse_time("last_update")}
    )


def normalize_phone(customers: DataFrame) -> DataFrame:
    """Strip non-digit characters from the phone number. Extension digits are kept."""
    return customers.withColumn("phone", digits_only("phone"))


def band_credit_score(customers: DataFrame) -> DataFrame:
    return customers.withColumn("credit_score_category", credit_band("credit_score"))

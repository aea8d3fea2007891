"""Email and phone normalization for matching. Placeholder values are treated as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from ledgerlake.functions.text import normalize_text

MIN_PHONE_DIGITS = 7


def valid_email_or_null() -> Column:
    """Return the normalized `email`, or null if it has no "@" (e.g. the placeholder "n/a")."""
    return when(col("email").contains("@"), normalize_text("email"))


def valid_phone_or_null() -> Column:
    """Return `phone`, or null if it is too short or a single repeated digit. Expects digits-only input."""
    return expr(
        f"IF(length(phone) >= {MIN_PHONE_DIGITS} AND replace(phone, left(phone, 1)) != '', phone, NULL)"
    )

"""Credit score banding and address parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    element_at,
    get,
    size,
    split,
    upper,
    when,
)

from ledgerlake.functions.text import trim_to_null

# Exclusive upper bound of each credit band.
CREDIT_BAND_LIMITS = {"very poor": 300, "poor": 600, "fair": 700, "good": 800}
TOP_CREDIT_BAND = "excellent"
CREDIT_BANDS = (*CREDIT_BAND_LIMITS, TOP_CREDIT_BAND)


def credit_band(score_col: str) -> Column:
    """Return the band for a credit score, or null if the score is null."""
    score = col(score_col)
    band_cases = [
        when(score < limit, band) for band, limit in CREDIT_BAND_LIMITS.items()
    ]
    return coalesce(*band_cases, when(score.isNotNull(), TOP_CREDIT_BAND))


def parse_address_by_position(address_col: str) -> dict[str, Column]:
    """Extract city, state and zip code by position from "street, city, ST zip", as stored in silver.

    Values are not trimmed and the zip code is an integer: "1 A St, Bex, AV 01970" gives " Bex", "AV" and 1970.
    """
    parts = split(address_col, ",")
    tokens = split(get(parts, 2), " ")
    return {
        "city": get(parts, 1),
        "state": get(tokens, 1),
        "zip_code": get(tokens, 2).try_cast("int"),
    }


def parse_normalized_address(address_col: str) -> dict[str, Column]:
    """Extract street, city, state and zip code, parsing from the right so the street can contain commas.

    Parts are trimmed, the state is uppercased and the zip code stays a string to preserve leading zeros.
    Empty parts become null. All fields are null if the address has fewer than three comma-separated parts.
    """
    raw_parts = split(address_col, ",")
    parts = when(size(raw_parts) >= 3, raw_parts)
    tokens = split(trim_to_null(element_at(parts, -1)), " +")
    return {
        "street": trim_to_null(
            array_join(F.slice(parts, 1, array_size(parts) - 2), ",")
        ),
        "city": trim_to_null(element_at(parts, -2)),
        "state": upper(get(tokens, 0)),
        "zip_code": get(tokens, 1),
    }

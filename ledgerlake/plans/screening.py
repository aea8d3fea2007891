"""Screen customer names against the watchlist. Matching ignores case and surrounding spaces, but not accents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.functions.text import normalize_text, normalize_and_collapse_spaces
from ledgerlake.operators.fuzzy import edit_distance_join
from ledgerlake.operators.joins import lookup_join


def find_watchlisted_customers(customers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return customers whose name is on the watchlist, once each even if multiple entries match."""
    watchlist_names = watchlist.select(
        normalize_text("listed_name").alias("folded_name")
    )
    normalized_customers = customers.withColumn("folded_name", normalize_text("name"))
    return lookup_join(
        normalized_customers, watchlist_names, ["folded_name"], "left_semi"
    ).drop("folded_name")


def find_fuzzy_matches(
    customers: DataFrame, watchlist: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return all customer and watchlist entry pairs whose names are within Levenshtein distance `max_distance`."""
    normalized_customers = customers.select(
        "customer_id", "name", normalize_and_collapse_spaces("name").alias("text")
    )
    entries = watchlist.withColumn(
        "listed_text", normalize_and_collapse_spaces("listed_name")
    )
    matches = lookup_join(
        edit_distance_join(
            normalized_customers, "text", entries, "listed_text", max_distance
        ),
        entries,
        ["listed_text"],
    )
    return lookup_join(normalized_customers, matches, ["text"]).select(
        "customer_id", "entry_id", "name", "listed_name", "list_name", "edit_distance"
    )

"""Deduplicate transactions, customers and branches to their current version.

The latest row for each id is kept in full. Ties are broken by the raw columns in ascending order with
nulls last, so the result is deterministic regardless of arrival order or batching.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, lower

from ledgerlake.feeds import BRANCHES, CUSTOMERS, LOAD_TIME, TRANSACTIONS, Feed
from ledgerlake.functions.times import parse_time
from ledgerlake.functions.values import finite_or_null, all_not_null
from ledgerlake.operators.cleaning import (
    band_credit_score,
    normalize_phone,
    parse_customer_dates,
)
from ledgerlake.operators.duplicates import first_per_key


def build_dedup_ordering(
    feed: Feed, required_columns: Sequence[str] = ()
) -> list[Column]:
    """Return the deduplication sort order: load time descending, then raw columns ascending.

    If `required_columns` is given, columns after the last of them can't affect their values and aren't read.
    """
    last_index = max(map(feed.columns.index, required_columns or feed.columns))
    return [
        desc(LOAD_TIME),
        *[asc_nulls_last(column) for column in feed.columns[1 : last_index + 1]],
    ]


@dataclass(frozen=True)
class VersioningSpec:
    """Rules for selecting and cleaning the current rows of a feed.

    Attributes:
        clean: Transforms deduplicated raw rows into their published form.
        altered: Columns whose raw values are modified by `clean`.
        version_time: Source timestamp column that takes precedence over load time; unparseable values sort as oldest.
    """

    feed: Feed
    clean: Callable[[DataFrame], DataFrame] = lambda winners: winners
    altered: tuple[str, ...] = ()
    version_time: str | None = None

    def winners(
        self,
        raw: DataFrame,
        required_columns: Sequence[str] = (),
        then: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest raw row per id, breaking remaining ties by `then`. Rows with a null id are dropped."""
        version_order = (
            [parse_time(self.version_time).desc_nulls_last()]
            if self.version_time
            else []
        )
        order = [
            *version_order,
            *build_dedup_ordering(self.feed, required_columns),
            *then,
        ]
        return first_per_key(
            raw.where(all_not_null(self.feed.key)), [self.feed.key], order
        )

    def current(self, raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Return the deduplicated, cleaned rows, optionally selecting only the given source columns."""
        return self.clean(self.winners(raw, columns)).select(*columns or "*")


def _clean_transactions(winners: DataFrame) -> DataFrame:
    return winners.withColumns(
        {
            "channel": lower("channel"),
            "amount": finite_or_null("amount"),
            "timestamp": parse_time("timestamp"),
        }
    )


def _clean_customers(winners: DataFrame) -> DataFrame:
    cleaned = band_credit_score(normalize_phone(parse_customer_dates(winners)))
    return cleaned.selectExpr(f"* EXCEPT ({LOAD_TIME})", LOAD_TIME)


TRANSACTION_VERSIONING = VersioningSpec(
    TRANSACTIONS, _clean_transactions, altered=("channel", "amount", "timestamp")
)
CUSTOMER_VERSIONING = VersioningSpec(
    CUSTOMERS,
    _clean_customers,
    altered=("phone", "join_date", "last_update"),
    version_time="last_update",
)
BRANCH_VERSIONING = VersioningSpec(BRANCHES)

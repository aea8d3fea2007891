"""Jobs that split source data into valid and quarantine tables. Each record is routed to exactly one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ledgerlake.feeds import FEEDS, Feed
from ledgerlake.plans.landing_checks import validate_lines, parse_valid_records
from ledgerlake.plans.quality import with_failure_reasons
from ledgerlake.session import run_concurrently
from ledgerlake.sources.folders import materialize
from ledgerlake.sources.warehouse import Table, Warehouse


def well_formed_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table("bronze", f"sound_{feed.name}")


def valid_transactions_table(warehouse: Warehouse) -> Table:
    return warehouse.table("bronze", "valid_transactions")


def quarantine_malformed_lines(warehouse: Warehouse, lines: DataFrame) -> Table:
    """Parse well-formed CSV lines into a typed table per feed, quarantine the rest and return the quarantine table."""
    checked_df = materialize(validate_lines(lines))
    quarantine_table = warehouse.table("bronze", "quarantined_lines")
    run_concurrently(
        warehouse.spark,
        partial(quarantine_table.write, checked_df.where("reason IS NOT NULL")),
        *[
            partial(
                well_formed_table(warehouse, feed).write,
                parse_valid_records(checked_df, feed),
            )
            for feed in FEEDS
        ],
    )
    return quarantine_table


def quarantine_invalid_transactions(
    warehouse: Warehouse, raw_transactions: DataFrame
) -> Table:
    """Write distinct valid transactions, quarantine the rest with failure reasons and return the quarantine table."""
    # Duplicates validate identically, so each write shuffles only its own rows and no caching is needed.
    checked_df = with_failure_reasons(raw_transactions)
    quarantine_table = warehouse.table("bronze", "quarantined_transactions")
    run_concurrently(
        warehouse.spark,
        partial(
            valid_transactions_table(warehouse).write,
            checked_df.where("reasons = ''").drop("reasons").distinct(),
        ),
        partial(quarantine_table.write, checked_df.where("reasons != ''").distinct()),
    )
    return quarantine_table

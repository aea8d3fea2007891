"""Bronze-to-silver load. Customers and transactions stream incrementally; branches are overwritten."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.feeds import (
    BRANCHES,
    CUSTOMERS,
    FEEDS,
    STREAMED_FEEDS,
    TRANSACTIONS,
    Feed,
)
from ledgerlake.jobs import bronze
from ledgerlake.plans.silver import clean_branches, clean_customers, clean_transactions
from ledgerlake.rules import REPORTING_TIMEZONE
from ledgerlake.sources.folders import make_folder, list_folder
from ledgerlake.sources.repairs import RepairLog
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_to,
    await_termination,
    running,
)

# The two jobs that can write to the silver transactions table.
SCHEDULED_RUNS = "scheduled runs"
CONTINUOUS_FEED = "the continuous feed"

_CLEANERS = {
    CUSTOMERS.name: clean_customers,
    TRANSACTIONS.name: clean_transactions,
    BRANCHES.name: clean_branches,
}


def table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table("silver", f"silver_{feed.name}")


def clean(df: DataFrame, feed: Feed, zone: str = REPORTING_TIMEZONE) -> DataFrame:
    return _CLEANERS[feed.name](df, zone)


def set_up(warehouse: Warehouse) -> None:
    """Create the silver tables if they do not exist. Call after `bronze.create_tables`."""
    for feed in FEEDS:
        table(warehouse, feed).create(
            clean(bronze.table(warehouse, feed).read(), feed).schema
        )


def claim_transactions_writer(warehouse: Warehouse, checkpoints: str, job: str) -> None:
    """Register `job` as the sole writer of silver transactions. The other deduplicates differently and is rejected."""
    claims_dir = f"{checkpoints}/{table(warehouse, TRANSACTIONS).name}/filled_by"
    if other_writers := list_folder(warehouse.spark, claims_dir) - {job}:
        raise ValueError(
            f"Silver's transactions are filled by {other_writers.pop()}, from whose progress {job} cannot continue. "
            "Use another warehouse and checkpoint folder"
        )
    make_folder(warehouse.spark, f"{claims_dir}/{job}")


def start_feed(
    warehouse: Warehouse,
    feed: Feed,
    checkpoints: str,
    zone: str = REPORTING_TIMEZONE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that cleans the bronze rows added since the last run and appends them to silver."""
    checkpoint_dir = RepairLog(warehouse.spark, checkpoints, feed).silver_checkpoints()
    bronze_df = bronze.table(warehouse, feed).read_stream(**pace.read_options)
    return append_to(
        table(warehouse, feed), clean(bronze_df, feed, zone), checkpoint_dir, pace
    )


def load_branches(
    warehouse: Warehouse, mode: str = "overwrite", zone: str = REPORTING_TIMEZONE
) -> Table:
    """Clean all bronze branches and write them to silver. Appending on every run would fan out the gold join."""
    return table(warehouse, BRANCHES).write(
        clean_branches(bronze.table(warehouse, BRANCHES).read(), zone), mode
    )


def load(
    warehouse: Warehouse, checkpoints: str, zone: str = REPORTING_TIMEZONE
) -> None:
    """Update all three silver tables from bronze, converting new rows' load timestamps to `zone`, then stop."""
    claim_transactions_writer(warehouse, checkpoints, SCHEDULED_RUNS)
    with running(
        *[
            partial(start_feed, warehouse, feed, checkpoints, zone)
            for feed in STREAMED_FEEDS
        ]
    ) as streams:
        load_branches(warehouse, zone=zone)
        await_termination(*streams)

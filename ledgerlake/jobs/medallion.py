"""Pipeline orchestration: a scheduled run from landing to gold, and continuous ingestion into silver."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql.streaming import StreamingQuery

from ledgerlake.feeds import FEEDS, TRANSACTIONS
from ledgerlake.functions.times import as_utc
from ledgerlake.jobs import bronze, gold, silver
from ledgerlake.plans.silver import standardize_transactions
from ledgerlake.rules import DEFAULT_SETTINGS, REPORTING_TIMEZONE, Settings
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.streaming.redelivery import first_deliveries
from ledgerlake.streaming.runner import TriggerConfig, append_to, running


def tables(warehouse: Warehouse) -> list[Table]:
    """Return the ten tables that `run` writes, in layer order."""
    feed_tables = [
        layer.table(warehouse, feed) for layer in (bronze, silver) for feed in FEEDS
    ]
    return feed_tables + [gold.table(warehouse, name) for name in gold.TABLES]


def run(
    warehouse: Warehouse,
    landing: str,
    checkpoints: str,
    clock: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    archive: str | None = None,
) -> None:
    """Process landed files through bronze, silver and gold.

    The run is idempotent: streams resume from their checkpoints, and the branch and gold tables are overwritten.
    It can be retried after a failure at any point, and rerunning without new files leaves the same rows. Rule
    changes apply to all of gold, while a time zone change only affects rows subsequently written to silver.
    """
    clock = as_utc(clock)
    silver.claim_transactions_writer(warehouse, checkpoints, silver.SCHEDULED_RUNS)
    bronze.create_tables(warehouse)
    bronze.load(
        warehouse, landing, checkpoints, clock, branch_mode="overwrite", archive=archive
    )
    silver.load(warehouse, checkpoints, settings.zone)
    gold.load(
        warehouse, clock, segment_rules=settings.segments, fraud_rules=settings.fraud
    )


def run_transaction_streams(
    warehouse: Warehouse,
    landing: str,
    checkpoints: str,
    interval: str,
    zone: str = REPORTING_TIMEZONE,
    archive: str | None = None,
) -> AbstractContextManager[list[StreamingQuery]]:
    """Stream transactions through bronze into silver for the duration of the `with` block.

    Load timestamps depend on trigger timing here, so they are excluded from the deduplication key. The resulting
    streaming state is incompatible with that of `run`, so a warehouse can use only one of the two.
    """
    trigger = TriggerConfig(interval)
    silver.claim_transactions_writer(warehouse, checkpoints, silver.CONTINUOUS_FEED)
    bronze.create_tables(warehouse)

    def start_bronze() -> StreamingQuery:
        return bronze.start_feed(
            warehouse, TRANSACTIONS, landing, checkpoints, pace=trigger, archive=archive
        )

    def start_silver() -> StreamingQuery:
        deduplicated_df = first_deliveries(
            bronze.table(warehouse, TRANSACTIONS).read_stream(**trigger.read_options)
        )
        standardized_df = standardize_transactions(deduplicated_df, zone)
        return append_to(
            silver.table(warehouse, TRANSACTIONS), standardized_df, checkpoints, trigger
        )

    return running(start_bronze, start_silver)

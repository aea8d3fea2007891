"""Queries that run the streaming jobs over all transactions and return their output tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.feeds import BRANCH_FK, BRANCHES, CUSTOMER_FK, CUSTOMERS, TRANSACTIONS
from ledgerlake.jobs import gold, silver
from ledgerlake.plans.silver import clean_transactions
from ledgerlake.queries.book import YEAR_END, BatchDataset, Sandbox
from ledgerlake.session import run_concurrently
from ledgerlake.streaming import redelivery
from ledgerlake.streaming.activity import (
    HourlyChannelTotals,
    CustomerSessions,
    RowCounts,
)
from ledgerlake.streaming.alerts import (
    HighValueAlerts,
    PendingSettlements,
    VelocityAlerts,
)
from ledgerlake.streaming.holding import ReleasedTransactions
from ledgerlake.streaming.replay import replay_batches, replay_aligned_batches, replay
from ledgerlake.streaming.runner import (
    IncrementalTable,
    append_to,
    await_termination,
    running,
)


def dedup_across_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transaction records across all loads."""
    sandbox = Sandbox.create(spark)
    raw_stream = BatchDataset(spark, data_dir).raw_stream(TRANSACTIONS)
    deduplicated_table = sandbox.warehouse.table("silver", "first_deliveries")
    await_termination(
        append_to(
            deduplicated_table,
            redelivery.first_deliveries(raw_stream),
            sandbox.checkpoints,
        )
    )
    return deduplicated_table.read()


def stream_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records that arrive within seven days and route all other rows to a rejects table."""
    sandbox = Sandbox.create(spark)
    on_time_table, rejected_table = (
        sandbox.warehouse.table("silver", name)
        for name in ("on_time_deliveries", "set_aside_deliveries")
    )
    for raw_stream in replay_batches(BatchDataset(spark, data_dir).raw(TRANSACTIONS)):
        with running(
            partial(
                append_to,
                on_time_table,
                redelivery.deduplicate_on_time_records(raw_stream),
                sandbox.checkpoints,
            ),
            partial(
                append_to,
                rejected_table,
                redelivery.get_rejected_records(raw_stream),
                sandbox.checkpoints,
            ),
        ) as queries:
            await_termination(*queries)
    return on_time_table.read()


def stream_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stream's running row counts before and after deduplication."""
    sandbox = Sandbox.create(spark)
    job = RowCounts(sandbox.warehouse, sandbox.checkpoints)
    await_termination(job.start(BatchDataset(spark, data_dir).raw_stream(TRANSACTIONS)))
    return job.read()


def stream_enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched gold table incrementally by appending each batch's new silver transactions."""
    dataset = BatchDataset(spark, data_dir)
    sandbox = _create_sandbox_with_dimensions(dataset)
    for raw_stream in replay_batches(dataset.raw(TRANSACTIONS)):
        _clean_into_silver(raw_stream, sandbox)
        await_termination(gold.start_enrichment(sandbox.warehouse, sandbox.checkpoints))
    return gold.table(sandbox.warehouse, gold.LIVE_ENRICHED_TABLE).read()


def stream_fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four row-level fraud rules to the silver transaction stream."""
    dataset = BatchDataset(spark, data_dir)
    sandbox = _create_sandbox_with_dimensions(dataset)
    _clean_into_silver(dataset.raw_stream(TRANSACTIONS), sandbox)
    await_termination(
        gold.start_flagging(sandbox.warehouse, sandbox.checkpoints, YEAR_END)
    )
    return gold.table(sandbox.warehouse, gold.LIVE_FLAGS_TABLE).read()


def stream_channel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly counts and amounts per channel and status, including late-arriving transactions."""
    return _replay_into_table(BatchDataset(spark, data_dir), HourlyChannelTotals)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's transactions, splitting on inactivity gaps longer than 30 minutes."""
    return _replay_into_table(BatchDataset(spark, data_dir), CustomerSessions)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 24-hour sliding windows in which a customer made more than five transactions."""
    return _replay_into_table(BatchDataset(spark, data_dir), VelocityAlerts)


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the load in which each customer's running total first exceeded the high-value threshold."""
    return _replay_into_table(BatchDataset(spark, data_dir), HighValueAlerts)


def stream_pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending transaction to its settlement, or mark it as waiting or overdue."""
    return _replay_into_table(BatchDataset(spark, data_dir), PendingSettlements)


def stream_held_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver transaction with the first load, if any, where its customer and branch were available."""
    dataset = BatchDataset(spark, data_dir)
    sandbox = Sandbox.create(spark)
    job = ReleasedTransactions(sandbox.warehouse, sandbox.checkpoints)
    for streams in replay_aligned_batches(
        [dataset.raw(feed) for feed in (TRANSACTIONS, CUSTOMERS, BRANCHES)]
    ):
        await_termination(job.start(*streams))
    return job.outcomes().select(
        "transaction_id",
        CUSTOMER_FK,
        BRANCH_FK,
        "amount",
        "timestamp",
        "arrived_at",
        "released_at",
        "outcome",
    )


def _replay_into_table(
    dataset: BatchDataset, kind: type[IncrementalTable]
) -> DataFrame:
    sandbox = Sandbox.create(dataset.spark)
    job = kind(sandbox.warehouse, sandbox.checkpoints)
    replay(dataset.raw(TRANSACTIONS), job.start)
    return job.read()


def _create_sandbox_with_dimensions(dataset: BatchDataset) -> Sandbox:
    sandbox = Sandbox.create(dataset.spark)
    write_tasks = [
        partial(silver.table(sandbox.warehouse, feed).write, dataset.silver(feed))
        for feed in (CUSTOMERS, BRANCHES)
    ]
    run_concurrently(dataset.spark, *write_tasks)
    return sandbox


def _clean_into_silver(raw_stream: DataFrame, sandbox: Sandbox) -> None:
    await_termination(
        append_to(
            silver.table(sandbox.warehouse, TRANSACTIONS),
            clean_transactions(raw_stream),
            sandbox.checkpoints,
        )
    )

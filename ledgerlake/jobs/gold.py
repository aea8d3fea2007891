"""Batch load of the four gold tables from silver, plus incremental streaming variants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.feeds import BRANCHES, CUSTOMERS, TRANSACTIONS
from ledgerlake.functions.times import as_utc
from ledgerlake.jobs import silver
from ledgerlake.plans.enrichment import enrich
from ledgerlake.plans.flags import build_fraud_flags, build_row_level_flags
from ledgerlake.plans.metrics import build_combined_report
from ledgerlake.plans.segments import assign_segments
from ledgerlake.rules import (
    DEFAULT_FRAUD_RULES,
    DEFAULT_SEGMENT_RULES,
    FraudRules,
    SegmentRules,
)
from ledgerlake.session import run_concurrently
from ledgerlake.sources.sizing import tune_partitions_for_input
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, append_to

# Names of the published gold tables.
ENRICHED_TABLE = "gold_joined_transactions_customers_branches"
SEGMENTS_TABLE = "gold_customer_segments"
FLAGS_TABLE = "gold_fraud_flags"
REPORT_TABLE = "gold_comprehensive_aggregated"
TABLES = (ENRICHED_TABLE, SEGMENTS_TABLE, FLAGS_TABLE, REPORT_TABLE)

# A table cannot mix batch and streaming writes, so the streams use separate tables.
LIVE_ENRICHED_TABLE = "gold_live_joined_transactions"
LIVE_FLAGS_TABLE = "gold_live_fraud_flags"


def table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table("gold", name)


def load(
    warehouse: Warehouse,
    clock: datetime | None = None,
    mode: str = "overwrite",
    segment_rules: SegmentRules = DEFAULT_SEGMENT_RULES,
    fraud_rules: FraudRules = DEFAULT_FRAUD_RULES,
) -> None:
    """Publish all four tables with a single run timestamp, in "overwrite" or "append" mode."""
    spark, clock = warehouse.spark, as_utc(clock)
    transactions = silver.table(warehouse, TRANSACTIONS).read()
    tune_partitions_for_input(spark, silver.table(warehouse, TRANSACTIONS).folder)

    def publish(name: str, df: DataFrame) -> Table:
        return table(warehouse, name).write(df, mode)

    def publish_segments() -> None:
        customers = silver.table(warehouse, CUSTOMERS).read()
        publish(
            SEGMENTS_TABLE,
            assign_segments(transactions, customers, clock, segment_rules),
        )

    def publish_enriched_and_downstream() -> None:
        enriched_df = _enrich_transactions(warehouse, transactions)
        enriched_table = publish(ENRICHED_TABLE, enriched_df)
        if mode == "overwrite":
            # The table contains only this run's rows, and reading it back is cheaper than recomputing the join.
            enriched_df = enriched_table.read()
        run_concurrently(
            spark,
            lambda: publish(
                FLAGS_TABLE, build_fraud_flags(enriched_df, clock, fraud_rules)
            ),
            lambda: publish(REPORT_TABLE, build_combined_report(enriched_df)),
        )

    run_concurrently(spark, publish_enriched_and_downstream, publish_segments)


def start_enrichment(
    warehouse: Warehouse, checkpoints: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Join each new silver transaction to the customer and branch snapshots taken at stream start."""
    return append_to(
        table(warehouse, LIVE_ENRICHED_TABLE),
        _read_enriched_stream(warehouse, pace),
        checkpoints,
        pace,
    )


def start_flagging(
    warehouse: Warehouse,
    checkpoints: str,
    clock: datetime | None = None,
    rules: FraudRules = DEFAULT_FRAUD_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that applies the four row-level fraud rules to each new silver transaction."""
    flags_df = build_row_level_flags(
        _read_enriched_stream(warehouse, pace), clock, rules
    )
    return append_to(table(warehouse, LIVE_FLAGS_TABLE), flags_df, checkpoints, pace)


def _read_enriched_stream(warehouse: Warehouse, pace: TriggerConfig) -> DataFrame:
    # Reading from silver keeps the stream stateless, which Spark requires to split skewed customer join partitions.
    return _enrich_transactions(
        warehouse,
        silver.table(warehouse, TRANSACTIONS).read_stream(**pace.read_options),
    )


def _enrich_transactions(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    return enrich(
        transactions,
        silver.table(warehouse, CUSTOMERS).read(),
        silver.table(warehouse, BRANCHES).read(),
    )

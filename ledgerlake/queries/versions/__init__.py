"""Queries over tables that are merged and refreshed to handle corrected, duplicate and late-arriving rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ledgerlake.feeds import (
    BRANCHES,
    BRANCH_FK,
    CUSTOMERS,
    CUSTOMER_FK,
    LOAD_TIME,
    LOCAL_LOAD_TIME,
    TRANSACTIONS,
)
from ledgerlake.jobs import upkeep
from ledgerlake.operators.cleaning import loaded_before
from ledgerlake.plans.current import (
    BRANCH_VERSIONING,
    CUSTOMER_VERSIONING,
    TRANSACTION_VERSIONING,
    VersioningSpec,
)
from ledgerlake.plans.enrichment import enrich, enrich_as_of
from ledgerlake.plans.flags import build_fraud_flags
from ledgerlake.plans.segments import compute_membership_changes
from ledgerlake.queries.book import MID_YEAR, YEAR_END, BatchDataset, Sandbox
from ledgerlake.session import run_concurrently
from ledgerlake.sources.folders import materialize
from ledgerlake.streaming.replay import replay
from ledgerlake.streaming.upserts import BranchDailyTotals, CurrentRows, CustomerHistory

LAST_REFRESH = datetime(2024, 12, 1, 6, tzinfo=timezone.utc)
QUARTER_ENDS = (
    MID_YEAR.replace(month=4),
    MID_YEAR,
    MID_YEAR.replace(month=10),
    YEAR_END,
)


def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transaction, upserting one delivery at a time."""
    return _upsert_current_rows(BatchDataset(spark, data_dir), TRANSACTION_VERSIONING)


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each customer, upserting one delivery at a time."""
    return _upsert_current_rows(BatchDataset(spark, data_dir), CUSTOMER_VERSIONING)


def current_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per branch after merging the full mid-year and year-end snapshots."""
    sandbox = Sandbox.create(spark)
    raw_df = BatchDataset(spark, data_dir).raw(BRANCHES)
    branches = CurrentRows(sandbox.warehouse, sandbox.checkpoints, BRANCH_VERSIONING)
    branches.create(raw_df)
    branches.merge(raw_df.where(col(LOAD_TIME) < MID_YEAR))
    branches.merge(raw_df)
    return branches.read()


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer version with its validity period (SCD Type 2), merging one delivery at a time."""
    sandbox = Sandbox.create(spark)
    history = CustomerHistory(sandbox.warehouse, sandbox.checkpoints)
    replay(BatchDataset(spark, data_dir).raw(CUSTOMERS), history.start)
    return history.read()


def point_in_time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the customer details as of the transaction time."""
    dataset = BatchDataset(spark, data_dir)
    transactions, history = run_concurrently(
        spark,
        lambda: dataset.stored_transactions(BRANCH_FK, "amount", "timestamp"),
        dataset.stored_history,
    )
    return enrich_as_of(transactions, history, dataset.current_branches())


def branch_daily_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily branch totals, updated for each delivery's new, duplicate and corrected transactions."""
    sandbox = Sandbox.create(spark)
    totals = BranchDailyTotals(sandbox.warehouse, sandbox.checkpoints)
    replay(BatchDataset(spark, data_dir).raw(TRANSACTIONS), totals.start)
    return totals.read()


def monthly_folder_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly partition's row count, total amount and number of rows added by the December refresh."""
    warehouse = Sandbox.create(spark).warehouse
    transactions = BatchDataset(spark, data_dir).silver(TRANSACTIONS)
    loaded_before_refresh = loaded_before(LAST_REFRESH)
    upkeep.append_to_monthly_partitions(
        warehouse, transactions.where(loaded_before_refresh)
    )
    monthly_df = upkeep.append_to_monthly_partitions(
        warehouse, transactions.where(~loaded_before_refresh)
    ).read()
    return monthly_df.groupBy("transaction_month").agg(
        count("*").alias("row_count"),
        count_if(~loaded_before_refresh).alias("added_rows"),
        F.sum("amount").alias("total_amount"),
    )


def fraud_flag_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case table after merging fraud flags from the mid-year run and then the year-end run."""
    dataset = BatchDataset(spark, data_dir)
    sandbox = Sandbox.create(spark)
    year_end_dfs = [
        materialize(dataset.silver(feed))
        for feed in (TRANSACTIONS, CUSTOMERS, BRANCHES)
    ]
    mid_year_dfs = [df.where(loaded_before(MID_YEAR)) for df in year_end_dfs]
    for as_of, silver_dfs in ((MID_YEAR, mid_year_dfs), (YEAR_END, year_end_dfs)):
        cases = upkeep.merge_flag_cases(
            sandbox.warehouse, build_fraud_flags(enrich(*silver_dfs), as_of), as_of
        )
    return cases.read()


def segment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's membership, entries and exits at the end of each quarter of 2024."""
    dataset = BatchDataset(spark, data_dir)
    warehouse = Sandbox.create(spark).warehouse
    transactions = materialize(
        dataset.silver(TRANSACTIONS).select(
            CUSTOMER_FK, "amount", "timestamp", LOCAL_LOAD_TIME
        )
    )
    customers = materialize(
        dataset.silver(CUSTOMERS).select(
            "customer_id", "credit_score", "join_date", LOCAL_LOAD_TIME
        )
    )
    snapshots = upkeep.snapshot_segments(
        warehouse, transactions, customers, QUARTER_ENDS
    )
    return compute_membership_changes(
        snapshots.read(), [quarter_end.date() for quarter_end in QUARTER_ENDS]
    )


def _upsert_current_rows(
    dataset: BatchDataset, versioning: VersioningSpec
) -> DataFrame:
    sandbox = Sandbox.create(dataset.spark)
    current_rows = CurrentRows(sandbox.warehouse, sandbox.checkpoints, versioning)
    replay(dataset.raw(versioning.feed), current_rows.start)
    return current_rows.read()

"""Data quality queries: file and row validation, and reconciliation across layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.feeds import BRANCHES, CUSTOMERS, FEEDS, TRANSACTIONS
from ledgerlake.jobs import quarantine
from ledgerlake.operators.joins import union_all
from ledgerlake.plans import landing_checks, quality
from ledgerlake.queries.book import YEAR_END, BatchDataset, Sandbox


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that a permissive load would silently corrupt, with a reason for each."""
    return quarantine.quarantine_malformed_lines(
        Sandbox.create(spark).warehouse, BatchDataset(spark, data_dir).landing_lines()
    ).read()


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's header against the declared schema and report line counts."""
    return landing_checks.audit_files(BatchDataset(spark, data_dir).landing_lines())


def transaction_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine transactions rejected from silver, listing every failed check for each."""
    raw_df = BatchDataset(spark, data_dir).raw_divided(TRANSACTIONS)
    return quarantine.quarantine_invalid_transactions(
        Sandbox.create(spark).warehouse, raw_df
    ).read()


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver transactions dropped by the gold join, noting whether the customer or branch key is unmatched."""
    dataset = BatchDataset(spark, data_dir)
    return quality.find_unmatched_transactions(
        dataset.silver(TRANSACTIONS),
        dataset.silver(CUSTOMERS),
        dataset.silver(BRANCHES),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's row counts and amounts from bronze to gold."""
    dataset = BatchDataset(spark, data_dir)
    return quality.reconcile(
        dataset.raw_divided(TRANSACTIONS),
        dataset.silver(CUSTOMERS),
        dataset.silver(BRANCHES),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length for every source column."""
    dataset = BatchDataset(spark, data_dir)
    return union_all(quality.profile_columns(dataset.raw(feed), feed) for feed in FEEDS)


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between event time and arrival for each load's transactions."""
    return quality.compute_arrival_delays(
        BatchDataset(spark, data_dir).raw_divided(TRANSACTIONS)
    )


def load_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify daily transaction load volume as missing, low, high or ok against its weekday baseline."""
    return quality.compute_load_volumes(
        BatchDataset(spark, data_dir).raw(TRANSACTIONS), YEAR_END
    )


def transaction_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs with conflicting source records."""
    return quality.find_id_conflicts(BatchDataset(spark, data_dir).raw(TRANSACTIONS))

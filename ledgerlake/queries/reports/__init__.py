"""Reports on customers and branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.feeds import BRANCH_FK, BRANCHES, CUSTOMER_FK, CUSTOMERS, TRANSACTIONS
from ledgerlake.plans import branches, currency, customers, history, segments
from ledgerlake.plans.enrichment import join_customer_and_branch
from ledgerlake.plans.flags import build_fraud_flags
from ledgerlake.queries.book import YEAR_END, BatchDataset
from ledgerlake.sources.folders import materialize


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per customer with attributes, activity, primary channel, segments and fraud flags."""
    dataset = BatchDataset(spark, data_dir)
    rule_columns = (
        "transaction_id",
        CUSTOMER_FK,
        BRANCH_FK,
        "transaction_type",
        "amount",
        "timestamp",
    )
    silver_df = materialize(dataset.silver(TRANSACTIONS).select(*rule_columns))
    current_df = dataset.current_transactions(
        "transaction_id", CUSTOMER_FK, "channel", "amount", "timestamp"
    )
    segments_df = segments.assign_segments(
        silver_df, dataset.silver(CUSTOMERS), YEAR_END
    )
    flags_df = build_fraud_flags(
        join_customer_and_branch(
            silver_df, dataset.silver(CUSTOMERS), dataset.silver(BRANCHES)
        ),
        YEAR_END,
    )
    return customers.build_customer_profiles(
        dataset.current_customers(), current_df, segments_df, flags_df
    )


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in customers and transaction amounts for each pair of segments."""
    dataset = BatchDataset(spark, data_dir)
    transactions_df = dataset.silver(TRANSACTIONS)
    return segments.compute_segment_overlap(
        segments.assign_segments(transactions_df, dataset.silver(CUSTOMERS), YEAR_END),
        transactions_df,
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        BatchDataset(spark, data_dir).current_transactions(), YEAR_END
    )


def join_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly signup cohort who transact in each subsequent month."""
    dataset = BatchDataset(spark, data_dir)
    return customers.compute_cohort_retention(
        dataset.current_customers(), dataset.current_transactions()
    )


def credit_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between credit bands on score updates."""
    return history.count_credit_band_transitions(
        BatchDataset(spark, data_dir).stored_history()
    )


def credit_bands_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by home state and credit band."""
    return customers.count_credit_bands_by_state(
        BatchDataset(spark, data_dir).current_customers()
    )


def customer_spend_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend in USD using the exchange rate on each transaction date."""
    dataset = BatchDataset(spark, data_dir)
    return currency.compute_usd_spend(
        dataset.current_transactions(), dataset.fx_rates()
    )


def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance per customer and currency after each completed transaction."""
    dataset = BatchDataset(spark, data_dir)
    columns = ("transaction_type", "amount", "currency", "timestamp", "status")
    return customers.compute_running_balances(
        dataset.stored_transactions(*columns), dataset.opening_balances()
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, transactions and customers per currency by branch, channel and month, with all subtotals."""
    return branches.cube(BatchDataset(spark, data_dir).current_transactions())


def branch_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per branch by total transaction amount."""
    dataset = BatchDataset(spark, data_dir)
    transactions_df = dataset.current_transactions(CUSTOMER_FK, BRANCH_FK, "amount")
    return branches.rank_top_customers(
        transactions_df, dataset.current_customers(), dataset.current_branches()
    )


def branch_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per branch with its seven-day moving average, month-to-date and prior-week values."""
    return branches.compute_daily_revenue_trend(
        BatchDataset(spark, data_dir).current_transactions()
    )


def branch_local_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each branch's activity by weekday and hour in its local time zone."""
    dataset = BatchDataset(spark, data_dir)
    return branches.aggregate_by_local_hour(
        dataset.current_transactions(), dataset.current_branches()
    )

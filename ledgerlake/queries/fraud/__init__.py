"""Queries for behavioural fraud rules, combined risk scores and watchlist screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import rules
from ledgerlake.feeds import BRANCH_FK, CUSTOMER_FK
from ledgerlake.plans import fraud, risk, screening
from ledgerlake.plans.flags import to_flag_rows
from ledgerlake.queries.book import YEAR_END, BatchDataset
from ledgerlake.session import run_concurrently
from ledgerlake.sources.folders import materialize


def flag_velocity_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions where the customer's trailing 24-hour transaction count exceeds five."""
    transactions_df = BatchDataset(spark, data_dir).stored_transactions("timestamp")
    return to_flag_rows(
        fraud.detect_high_velocity(transactions_df), rules.VELOCITY, YEAR_END
    )


def flag_unusual_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions outside the customer's most frequent location."""
    dataset = BatchDataset(spark, data_dir)
    unusual_location_df = fraud.detect_unusual_locations(
        dataset.stored_transactions(BRANCH_FK), dataset.current_branches()
    )
    return to_flag_rows(unusual_location_df, rules.NEW_LOCATION, YEAR_END)


def flag_watchlist_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions by customers in the watchlist table."""
    dataset = BatchDataset(spark, data_dir)
    transactions_df = dataset.current_transactions("transaction_id", CUSTOMER_FK)
    watchlisted_df = fraud.detect_watchlist_transactions(
        transactions_df, dataset.current_customers(), dataset.watchlist()
    )
    return to_flag_rows(watchlisted_df, rules.WATCHLIST, YEAR_END)


def flag_amount_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions far above the customer's historical amounts."""
    transactions_df = BatchDataset(spark, data_dir).stored_transactions(
        "amount", "timestamp"
    )
    return to_flag_rows(
        fraud.detect_amount_outliers(transactions_df), rules.PATTERN, YEAR_END
    )


def flag_split_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: customers whose individually within-limit transactions exceed the limit in one day."""
    return fraud.detect_structuring(
        BatchDataset(spark, data_dir).current_transactions()
    )


def flag_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate charges: transactions repeated within five minutes under a new ID."""
    transactions_df = BatchDataset(spark, data_dir).stored_transactions(
        "transaction_type", "amount", "currency", "timestamp"
    )
    return fraud.detect_duplicate_charges(transactions_df)


def flag_rapid_location_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transactions at a different location within an hour of the customer's previous transaction."""
    dataset = BatchDataset(spark, data_dir)
    return fraud.detect_rapid_location_changes(
        dataset.stored_transactions(BRANCH_FK, "timestamp"), dataset.current_branches()
    )


def flag_after_contact_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transfers and withdrawals within a week after a customer's email or phone changes."""
    dataset = BatchDataset(spark, data_dir)
    transactions_df, contact_changes_df = run_concurrently(
        spark,
        lambda: dataset.stored_transactions("transaction_type", "amount", "timestamp"),
        lambda: materialize(
            fraud.detect_contact_changes(
                dataset.stored_history(), dataset.contact_updates()
            )
        ),
    )
    return fraud.detect_account_takeovers(transactions_df, contact_changes_df)


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transactions that follow more than three months of customer inactivity."""
    return fraud.detect_reactivations(
        BatchDataset(spark, data_dir).current_transactions()
    )


def transaction_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the confidences of all triggered rules into one risk score per flagged transaction."""
    _, rule_hits_df = _evaluate_rules(BatchDataset(spark, data_dir))
    return risk.compute_risk_scores(rule_hits_df)


def branch_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches within each month by the fraction of their transactions that are flagged."""
    return risk.rank_branches_by_flag_rate(
        *_evaluate_rules(BatchDataset(spark, data_dir))
    )


def flag_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against the fraud review labels."""
    dataset = BatchDataset(spark, data_dir)
    return risk.compute_rule_precision_recall(
        *_evaluate_rules(dataset), dataset.fraud_reviews()
    )


def watchlist_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose name is within an edit distance of two from a watchlist entry."""
    dataset = BatchDataset(spark, data_dir)
    return screening.find_fuzzy_matches(
        dataset.current_customers(), dataset.watchlist()
    )


def _evaluate_rules(dataset: BatchDataset) -> tuple[DataFrame, DataFrame]:
    transactions_df = dataset.stored_transactions(BRANCH_FK, "amount", "timestamp")
    rule_hits_df = risk.evaluate_rules(
        transactions_df,
        dataset.current_customers(),
        dataset.current_branches(),
        dataset.watchlist(),
    )
    return transactions_df, rule_hits_df

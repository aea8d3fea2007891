"""Queries for the four gold tables and their individual segments, flags and metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake import rules
from ledgerlake.feeds import CUSTOMERS, CUSTOMER_FK, FEEDS, TRANSACTIONS
from ledgerlake.jobs import gold, inventory, silver
from ledgerlake.operators.joins import union_all
from ledgerlake.plans import flags, metrics, segments
from ledgerlake.queries.book import YEAR_END, BatchDataset, Sandbox
from ledgerlake.session import run_concurrently


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of transactions enriched with customer and branch details."""
    return _publish_to_gold(
        gold.ENRICHED_TABLE, BatchDataset(spark, data_dir).enriched()
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of high-value, new, inactive, credit-risk and loyal customers."""
    dataset = BatchDataset(spark, data_dir)
    segments_df = segments.assign_segments(
        dataset.silver(TRANSACTIONS), dataset.silver(CUSTOMERS), YEAR_END
    )
    return _publish_to_gold(gold.SEGMENTS_TABLE, segments_df)


def fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of amount, velocity, location, watchlist and transaction type flags."""
    return _publish_to_gold(
        gold.FLAGS_TABLE,
        flags.build_fraud_flags(BatchDataset(spark, data_dir).enriched(), YEAR_END),
    )


def comprehensive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold report combining each customer's metrics with those of the branches and channels they use."""
    return _publish_to_gold(
        gold.REPORT_TABLE,
        metrics.build_combined_report(BatchDataset(spark, data_dir).enriched()),
    )


def load_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four gold tables from stored silver tables and summarize their columns, rows and distinct IDs."""
    dataset = BatchDataset(spark, data_dir)
    warehouse = Sandbox.create(spark).warehouse
    run_concurrently(
        spark,
        *[
            partial(silver.table(warehouse, feed).write, dataset.silver(feed))
            for feed in FEEDS
        ],
    )
    gold.load(warehouse, YEAR_END)
    id_columns = {
        gold.ENRICHED_TABLE: "transaction_id",
        gold.SEGMENTS_TABLE: "customer_id",
        gold.FLAGS_TABLE: "transaction_id",
        gold.REPORT_TABLE: CUSTOMER_FK,
    }
    return union_all(
        inventory.summary(gold.table(warehouse, name), column)
        for name, column in id_columns.items()
    )


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, average transaction value, transaction count and lifetime value per customer."""
    return metrics.aggregate_by_customer(BatchDataset(spark, data_dir).enriched())


def branch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and transaction count per branch."""
    return metrics.aggregate_by_branch(BatchDataset(spark, data_dir).enriched())


def channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count and revenue per channel."""
    return metrics.aggregate_by_channel(BatchDataset(spark, data_dir).enriched())


def segment_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose total transaction amount exceeds 10,000."""
    return _get_activity_segment(BatchDataset(spark, data_dir), rules.HIGH_VALUE)


def segment_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose last transaction is more than three months old."""
    return _get_activity_segment(BatchDataset(spark, data_dir), rules.INACTIVE)


def segment_new_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who joined within the last month."""
    return _get_attribute_segment(BatchDataset(spark, data_dir), rules.NEW_USER)


def segment_credit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose credit score is below 600 or missing."""
    return _get_attribute_segment(BatchDataset(spark, data_dir), rules.CREDIT_RISK)


def segment_loyal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who joined more than five years ago."""
    return _get_attribute_segment(BatchDataset(spark, data_dir), rules.LOYAL)


def flag_unusual_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions with an amount above 10,000."""
    return _build_row_level_flag(BatchDataset(spark, data_dir), rules.UNUSUAL_AMOUNT)


def flag_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the first transaction of each customer with more than five transactions."""
    return flags.to_flag_rows(
        flags.find_velocity_violations(BatchDataset(spark, data_dir).enriched()),
        rules.VELOCITY,
        YEAR_END,
    )


def flag_new_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions at branches outside the configured usual location."""
    return _build_row_level_flag(BatchDataset(spark, data_dir), rules.NEW_LOCATION)


def flag_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions by customers whose name is on the configured watchlist."""
    return _build_row_level_flag(BatchDataset(spark, data_dir), rules.WATCHLIST)


def flag_pattern_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions marked as suspicious in the source data."""
    return _build_row_level_flag(BatchDataset(spark, data_dir), rules.PATTERN)


def _publish_to_gold(name: str, df: DataFrame) -> DataFrame:
    return gold.table(Sandbox.create(df.sparkSession).warehouse, name).write(df).read()


def _get_activity_segment(dataset: BatchDataset, segment: rules.Segment) -> DataFrame:
    return segments.assign_activity_segments(
        dataset.silver(TRANSACTIONS), YEAR_END
    ).where(col("segment_name") == segment.name)


def _get_attribute_segment(dataset: BatchDataset, segment: rules.Segment) -> DataFrame:
    return segments.assign_attribute_segments(
        dataset.silver(CUSTOMERS), YEAR_END
    ).where(col("segment_name") == segment.name)


def _build_row_level_flag(dataset: BatchDataset, flag: rules.Flag) -> DataFrame:
    return flags.to_flag_rows(
        dataset.enriched().where(flags.build_row_level_conditions()[flag]),
        flag,
        YEAR_END,
    )

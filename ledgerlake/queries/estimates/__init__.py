"""Sketch, sampling and ML model queries. Results are approximate, within an error tolerance."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.feeds import BRANCH_FK, CUSTOMER_FK, TRANSACTIONS
from ledgerlake.models import customers, forecasts, transactions
from ledgerlake.operators.sampling import stratified_sample
from ledgerlake.plans import sketches
from ledgerlake.queries.book import YEAR_END, BatchDataset, Sandbox

# Hold out the last months of 2024 for model evaluation.
TRAINING_CUTOFF = datetime(2024, 9, 1, tzinfo=timezone.utc)
FORECAST_START = date(2024, 10, 1)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers by branch and month, with all totals, from stored sketches."""
    sketch_table = Sandbox.create(spark).warehouse.table("gold", "customer_sketches")
    sketch_table.write(
        sketches.build_customer_sketches(
            BatchDataset(spark, data_dir).raw(TRANSACTIONS)
        )
    )
    return sketches.estimate_active_customers(sketch_table.read())


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per currency and channel, for tuning the unusual-amount threshold."""
    return sketches.estimate_amount_percentiles(
        BatchDataset(spark, data_dir).current_transactions(
            "currency", "channel", "amount"
        )
    )


def approx_busiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers who account for more than about 2% of a branch's rows."""
    return sketches.find_heavy_hitters(BatchDataset(spark, data_dir).raw(TRANSACTIONS))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% random sample of transactions, stratified by branch."""
    transactions_df = BatchDataset(spark, data_dir).stored_transactions(
        BRANCH_FK, "amount", "timestamp"
    )
    population_df = transactions_df.select(
        "transaction_id", BRANCH_FK, CUSTOMER_FK, "amount", "timestamp"
    )
    return stratified_sample(population_df, [BRANCH_FK], "transaction_id", 100)


def fraud_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transaction's fraud probability with a model trained on earlier fraud reviews."""
    dataset = BatchDataset(spark, data_dir)
    columns = ("channel", "transaction_type", "amount", "timestamp", "status")
    transactions_df = dataset.current_transactions(
        "transaction_id", CUSTOMER_FK, BRANCH_FK, *columns
    )
    return transactions.predict_fraud_probabilities(
        transactions_df, dataset.fraud_reviews(), TRAINING_CUTOFF
    )


def pattern_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction's deviation from the customer's usual amounts, branches and frequency."""
    dataset = BatchDataset(spark, data_dir)
    transactions_df = dataset.current_transactions(
        "transaction_id", CUSTOMER_FK, BRANCH_FK, "amount", "timestamp"
    )
    return transactions.score_anomalies(transactions_df, dataset.fraud_reviews())


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by transaction frequency, size and channel usage."""
    return customers.behaviour_segments(
        BatchDataset(spark, data_dir).current_transactions()
    )


def inactivity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active customer's probability of making no transactions in Q4 2024."""
    return forecasts.inactivity(
        BatchDataset(spark, data_dir).current_transactions(), FORECAST_START
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's Q4 2024 spend as of the start of the quarter, alongside actual spend."""
    return forecasts.spend(
        BatchDataset(spark, data_dir).current_transactions(), FORECAST_START
    )


def credit_score_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's credit score from behavioural features."""
    dataset = BatchDataset(spark, data_dir)
    return customers.estimate_credit_scores(
        dataset.current_customers(), dataset.current_transactions(), YEAR_END.date()
    )

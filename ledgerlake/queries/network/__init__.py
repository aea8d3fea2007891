"""Graph queries over customers linked by shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.feeds import CUSTOMER_FK, CUSTOMERS
from ledgerlake.plans import identity, network
from ledgerlake.queries.book import BatchDataset


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers sharing emails or phones, such as households and fraud rings."""
    return network.find_linked_groups(BatchDataset(spark, data_dir).current_customers())


def watchlist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each connected customer's distance in hops to the nearest watchlisted customer."""
    dataset = BatchDataset(spark, data_dir)
    return network.compute_watchlist_exposure(
        dataset.current_customers(), dataset.watchlist()
    )


def fraud_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from customers with confirmed fraud through shared contact details."""
    dataset = BatchDataset(spark, data_dir)
    transactions_df = dataset.current_transactions("transaction_id", CUSTOMER_FK)
    labelled_customers_df = network.with_confirmed_fraud(
        dataset.current_customers(), transactions_df, dataset.fraud_reviews()
    )
    return network.propagate_risk(labelled_customers_df)


def same_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer ID to a person and their merged record, using fuzzy name matching."""
    dataset = BatchDataset(spark, data_dir)
    return identity.merge_customer_records(
        dataset.current_customers(), identity.resolve_identities(dataset.raw(CUSTOMERS))
    )

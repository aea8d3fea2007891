"""Enrich transactions with customer and branch attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlake.feeds import BRANCH_FK, CUSTOMER_FK, LOCAL_LOAD_TIME, TRANSACTIONS
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import as_of_join

_CUSTOMER_DETAIL_COLUMNS = [
    "customer_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "credit_score_category",
    "customer_extract_time_ist",
]
_BRANCH_DETAIL_COLUMNS = [
    "branch_name",
    "location",
    "timezone",
    "branch_extract_time_ist",
]


def alias_customer_columns(customers: DataFrame) -> DataFrame:
    """Rename customer columns for joining to transactions."""
    return customers.withColumnsRenamed(
        {
            "customer_id": CUSTOMER_FK,
            "name": "customer_name",
            LOCAL_LOAD_TIME: "customer_extract_time_ist",
        }
    )


def alias_branch_columns(branches: DataFrame) -> DataFrame:
    """Rename branch columns for joining to transactions."""
    return branches.withColumnsRenamed(
        {
            "branch_id": BRANCH_FK,
            "name": "branch_name",
            LOCAL_LOAD_TIME: "branch_extract_time_ist",
        }
    )


def enrich(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Inner join silver transactions (batch or streaming) to the silver customer and branch tables.

    Unmatched transactions are dropped, and the join fans out if a customer or branch has multiple rows.
    """
    return join_customer_and_branch(transactions, customers, branches).select(
        *TRANSACTIONS.columns,
        col(LOCAL_LOAD_TIME).alias("transaction_extract_time_ist"),
        *_CUSTOMER_DETAIL_COLUMNS,
        *_BRANCH_DETAIL_COLUMNS,
    )


def join_customer_and_branch(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Apply the joins used by `enrich`, keeping all columns of the three inputs."""
    with_branch = lookup_join(transactions, alias_branch_columns(branches), [BRANCH_FK])
    return lookup_join(with_branch, alias_customer_columns(customers), [CUSTOMER_FK])


def enrich_as_of(
    transactions: DataFrame, history: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return exactly one row per current transaction, joined to the customer version valid at its timestamp."""
    versions = alias_customer_columns(history)
    version_starts = versions.withColumnRenamed("valid_from", "timestamp")
    with_version = as_of_join(
        transactions,
        version_starts,
        CUSTOMER_FK,
        "timestamp",
        "transaction_id",
        "version_no",
    )
    with_customer = lookup_join(
        with_version, versions, [CUSTOMER_FK, "version_no"], "left"
    )
    return lookup_join(
        with_customer, alias_branch_columns(branches), [BRANCH_FK], "left"
    ).select(
        "transaction_id",
        CUSTOMER_FK,
        "timestamp",
        "amount",
        "version_no",
        "customer_name",
        "address",
        "credit_score",
        "branch_name",
        "location",
    )

"""Aggregate enriched transactions by customer, branch and channel.

Counts include only rows with a transaction id. Sums and averages skip null amounts, and mix currencies,
types and statuses; use `plans.currency` for amounts converted to dollars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerlake.feeds import BRANCH_FK, CUSTOMER_FK
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.folders import materialize

_CUSTOMER_KEYS = [CUSTOMER_FK, "customer_name"]
_BRANCH_KEYS = [BRANCH_FK, "branch_name"]
_CHANNEL_KEYS = ["channel"]


def aggregate_by_customer(enriched: DataFrame) -> DataFrame:
    """Return each customer's total spend, average amount, transaction count and lifetime value (average * count)."""
    return _select_customer_metrics(_aggregate_totals(enriched, _CUSTOMER_KEYS))


def aggregate_by_branch(enriched: DataFrame) -> DataFrame:
    return _select_branch_metrics(_aggregate_totals(enriched, _BRANCH_KEYS))


def aggregate_by_channel(enriched: DataFrame) -> DataFrame:
    return _select_channel_metrics(_aggregate_totals(enriched, _CHANNEL_KEYS))


def build_combined_report(enriched: DataFrame) -> DataFrame:
    """Join the customer, branch and channel metrics for each combination of the three present in the data.

    Totals repeat across rows, so the report must not be summed. The transactions are scanned only once: all
    totals are rolled up from a single pre-aggregation at the report's grain.
    """
    base_totals = materialize(
        _aggregate_totals(enriched, _CUSTOMER_KEYS + _BRANCH_KEYS + _CHANNEL_KEYS)
    )
    customer_metrics = _select_customer_metrics(_roll_up(base_totals, _CUSTOMER_KEYS))
    branch_metrics = _select_branch_metrics(_roll_up(base_totals, _BRANCH_KEYS))
    channel_metrics = _select_channel_metrics(_roll_up(base_totals, _CHANNEL_KEYS))
    report = base_totals
    for metrics, keys in (
        (customer_metrics, _CUSTOMER_KEYS),
        (branch_metrics, _BRANCH_KEYS),
        (channel_metrics, _CHANNEL_KEYS),
    ):
        report = lookup_join(report, metrics, keys, "left", match_nulls=True)
    return report.select(
        *customer_metrics.columns, *branch_metrics.columns, *channel_metrics.columns
    ).drop(BRANCH_FK)


def _aggregate_totals(enriched: DataFrame, keys: list[str]) -> DataFrame:
    return enriched.groupBy(keys).agg(
        F.sum("amount").alias("amount"),
        count("amount").alias("amounts"),
        count("transaction_id").alias("ids"),
    )


def _roll_up(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.groupBy(keys).agg(
        *[F.sum(measure).alias(measure) for measure in ("amount", "amounts", "ids")]
    )


def _select_customer_metrics(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        *_CUSTOMER_KEYS,
        "amount AS total_spent",
        "try_divide(amount, amounts) AS average_transaction_value",
        "ids AS transaction_count",
        "try_divide(amount, amounts) * ids AS cltv",
    )


def _select_branch_metrics(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        *_BRANCH_KEYS,
        "amount AS total_branch_revenue",
        "ids AS total_branch_transactions",
    )


def _select_channel_metrics(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        *_CHANNEL_KEYS,
        "ids AS total_channel_transactions",
        "amount AS total_channel_revenue",
    )

"""Combine the behavioural fraud rules into risk scores, branch flag rates, and per-rule precision and recall."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    rank,
    struct,
    when,
)

from ledgerlake.feeds import BRANCH_FK, CUSTOMER_FK
from ledgerlake.functions.text import concat_matching_labels
from ledgerlake.functions.times import month_start
from ledgerlake.functions.values import all_not_null, sum_or_zero
from ledgerlake.operators.duplicates import first_per_key
from ledgerlake.operators.joins import union_all
from ledgerlake.plans import fraud
from ledgerlake.rules import (
    DEFAULT_FRAUD_RULES,
    FLAGS,
    NEW_LOCATION,
    PATTERN,
    UNUSUAL_AMOUNT,
    VELOCITY,
    WATCHLIST,
    FraudRules,
)


def evaluate_rules(
    transactions: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    watchlist: DataFrame,
    rules: FraudRules = DEFAULT_FRAUD_RULES,
) -> DataFrame:
    """Return one row per transaction that triggers any rule, with a boolean column for each flag id.

    Each rule rescans a few columns of the current transactions, so pass a materialized table.
    """
    hits_by_flag = {
        UNUSUAL_AMOUNT: transactions.where(col("amount") > rules.amount_limit),
        VELOCITY: fraud.detect_high_velocity(transactions, rules),
        NEW_LOCATION: fraud.detect_unusual_locations(transactions, branches),
        WATCHLIST: fraud.detect_watchlist_transactions(
            transactions, customers, watchlist
        ),
        PATTERN: fraud.detect_amount_outliers(transactions, rules),
    }
    labelled_hits = [
        hits.selectExpr("transaction_id", CUSTOMER_FK, f"'{flag.flag_id}' AS flag_id")
        for flag, hits in hits_by_flag.items()
    ]
    return (
        union_all(labelled_hits)
        .groupBy("transaction_id", CUSTOMER_FK)
        .agg(
            *[
                expr(f"bool_or(flag_id = '{flag.flag_id}') AS {flag.flag_id}")
                for flag in FLAGS
            ]
        )
    )


def compute_risk_scores(rule_hits: DataFrame) -> DataFrame:
    """Score each transaction as 1 - product(1 - confidence) over its triggered rules, assuming independence."""
    false_positive_probability = reduce(
        mul,
        [when(col(flag.flag_id), 1 - flag.confidence).otherwise(1.0) for flag in FLAGS],
    )
    return rule_hits.select(
        "transaction_id",
        CUSTOMER_FK,
        concat_matching_labels(
            {flag.flag_id: col(flag.flag_id) for flag in FLAGS}
        ).alias("flag_ids"),
        expr(" + ".join(f"int({flag.flag_id})" for flag in FLAGS)).alias("flag_count"),
        (1 - false_positive_probability).alias("risk_score"),
    )


def rank_branches_by_flag_rate(
    transactions: DataFrame, rule_hits: DataFrame
) -> DataFrame:
    """Rank branches within each month by the fraction of their transactions that trigger a rule."""
    flagged = rule_hits.selectExpr("transaction_id", "true AS flagged")
    return (
        transactions.where(all_not_null(BRANCH_FK, "timestamp"))
        .join(flagged, "transaction_id", "left")
        .groupBy(BRANCH_FK, month_start("timestamp").alias("transaction_month"))
        .agg(
            count("*").alias("transaction_count"),
            count("flagged").alias("flagged_count"),
            (count("flagged") / count("*")).alias("flag_rate"),
            sum_or_zero(when(col("flagged"), col("amount"))).alias("flagged_amount"),
        )
        .withColumn(
            "rate_rank",
            rank().over(
                Window.partitionBy("transaction_month").orderBy(desc("flag_rate"))
            ),
        )
    )


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null investigator verdict, `is_fraud`, for each transaction that has one."""
    decided_reviews = reviews.where(all_not_null("transaction_id", "is_fraud"))
    latest_reviews = first_per_key(
        decided_reviews, ["transaction_id"], [desc("reviewed_at"), desc("review_id")]
    )
    return latest_reviews.select("transaction_id", "is_fraud")


def compute_rule_precision_recall(
    transactions: DataFrame, rule_hits: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each rule's precision and recall over the current transactions that have a verdict."""
    reviewed_transactions = verdicts(reviews).join(
        transactions.select("transaction_id"), "transaction_id"
    )
    rule_counts = [
        struct(
            lit(flag.flag_id).alias("flag_id"),
            lit(flag.confidence).alias("confidence_score"),
            expr(f"count_if({flag.flag_id}) AS reviewed_flags"),
            expr(f"count_if(is_fraud AND {flag.flag_id}) AS confirmed_flags"),
            expr(f"count_if(is_fraud AND {flag.flag_id} IS NOT TRUE) AS missed_frauds"),
        )
        for flag in FLAGS
    ]
    return (
        reviewed_transactions.join(rule_hits, "transaction_id", "left")
        .agg(array(*rule_counts).alias("tallies"))
        .select(inline("tallies"))
        .selectExpr(
            "*",
            "try_divide(confirmed_flags, reviewed_flags) AS precision_rate",
            "try_divide(confirmed_flags, confirmed_flags + missed_frauds) AS recall_rate",
        )
    )

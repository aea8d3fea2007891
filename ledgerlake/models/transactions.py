"""Transaction-level scoring: anomaly scores against each customer's baseline, and fraud probabilities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    to_date,
)

from ledgerlake.feeds import BRANCH_FK, CUSTOMER_FK
from ledgerlake.functions.times import as_utc, month_start
from ledgerlake.functions.values import hash_prefixed_keys, all_not_null
from ledgerlake.models.linear import Features, fit_logistic
from ledgerlake.operators.joins import lookup_join
from ledgerlake.plans.risk import verdicts
from ledgerlake.rules import DEFAULT_FRAUD_RULES, FraudRules
from ledgerlake.sources.folders import materialize

# Smoothing priors for customers with little history: a pseudo-count of transactions with a log-amount
# variance of 1, and a pseudo-count of days with no transactions.
PRIOR_TRANSACTIONS = 20
PRIOR_DAYS = 60

_LOG_AMOUNT = "log1p(abs(amount))"


def with_deviation_features(transactions: DataFrame) -> DataFrame:
    """Add three features measuring a transaction's deviation from its customer's baseline (0 if unknown).

    - `amount_excess`: z-score of the log amount relative to the customer's mean.
    - `branch_rarity`: negative log of the fraction of the customer's active days that were at this branch.
    - `burst`: log ratio of the day's transaction count to the count expected from the customer's daily rate.

    Baselines are weighted by day rather than by transaction, so a single burst doesn't dominate them.
    """
    daily_rate = f"all_rows / (30 * active_months + {PRIOR_DAYS})"
    return lookup_join(
        transactions, _build_customer_profiles(transactions), [CUSTOMER_FK], "left"
    ).selectExpr(
        *[f"`{column}`" for column in transactions.columns],
        f"coalesce(({_LOG_AMOUNT} - usual_size) / size_spread, 0) AS amount_excess",
        f"coalesce(ln(all_visits / try_element_at(branch_visits, {BRANCH_FK})), 0) AS branch_rarity",
        f"greatest(ln(try_element_at(day_rows, date(timestamp)) / (1 + {daily_rate})), 0) AS burst",
    )


def _build_customer_profiles(transactions: DataFrame) -> DataFrame:
    """Build one row of baseline statistics per customer, so transactions can be enriched with a single join.

    Transactions are pre-aggregated by branch and day, which bounds the rows one customer sends to a task.
    """

    def collect_map(key: str, value: str, condition: str = "true") -> Column:
        entries = f"collect_set(struct({key}, {value})) FILTER (WHERE {key} IS NOT NULL AND {condition})"
        return expr(f"map_from_entries(sort_array({entries})) AS {value}")

    visits = (
        transactions.where(all_not_null(CUSTOMER_FK))
        .groupBy(CUSTOMER_FK, BRANCH_FK, to_date("timestamp").alias("day"))
        .agg(count("*").alias("rows"), expr(f"avg({_LOG_AMOUNT}) AS size"))
        .repartition(CUSTOMER_FK)
        .withColumn(
            "branch_visits",
            count("*").over(
                Window.partitionBy(*hash_prefixed_keys(CUSTOMER_FK, BRANCH_FK))
            ),
        )
        .withColumn(
            "day_rows",
            F.sum("rows").over(
                Window.partitionBy(*hash_prefixed_keys(CUSTOMER_FK), "day")
            ),
        )
    )
    return visits.groupBy(CUSTOMER_FK).agg(
        count("*").alias("all_visits"),
        avg("size").alias("usual_size"),
        expr(
            f"sqrt((count(size) * var_pop(size) + {PRIOR_TRANSACTIONS}) / (count(size) + {PRIOR_TRANSACTIONS}))"
        ).alias("size_spread"),
        size(collect_set(month_start("day"))).alias("active_months"),
        F.sum("rows").alias("all_rows"),
        collect_map(BRANCH_FK, "branch_visits"),
        collect_map("day", "day_rows", "day_rows > 1"),
    )


def _with_fraud_labels(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `is_fraud` and materialize the result. Current transactions are already partitioned by the join key."""
    return materialize(transactions.join(verdicts(reviews), "transaction_id", "left"))


def score_anomalies(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute an unsupervised anomaly score per transaction. The fraud label is included only for evaluation.

    Each term approximates the negative log-likelihood of one deviation, so their sum scores all three
    jointly. Branch rarity has the lowest weight because using an unusual branch is fairly common on its own.
    """
    score_expr = (
        "pow(greatest(amount_excess, 0), 2) / 2 + 2 * burst + branch_rarity / 2"
    )
    features_df = with_deviation_features(_with_fraud_labels(transactions, reviews))
    return features_df.selectExpr(
        "transaction_id", f"{score_expr} AS anomaly_score", "is_fraud"
    )


def fraud_features(rules: FraudRules = DEFAULT_FRAUD_RULES) -> Features:
    transaction_types = ("suspicious", "transfer", "deposit", "withdrawal")
    return {
        "size": "log1p(abs(amount))",
        "amount_excess": "least(greatest(amount_excess, 0), 3)",
        "far_above_usual": "least(greatest(amount_excess - 1, 0), 1.5)",
        "just_under_limit": f"amount BETWEEN {0.9 * rules.amount_limit} AND {rules.amount_limit}",
        "burst": "least(burst, 2.5)",
        "long_burst": "least(greatest(burst - 0.7, 0), 1.5)",
        "away": "least(branch_rarity, 1)",
        "away_in_burst": "least(branch_rarity, 1) * least(burst, 1.5)",
        "away_with_large_amount": "least(branch_rarity, 1) * least(greatest(amount_excess, 0), 2)",
        "remote": "trim(channel) IN ('web', 'mobile')",
        "failed": "startswith(lower(status), 'failed')",
        "at_night": "hour(timestamp) < 6",
        **{
            txn_type: f"lower(trim(transaction_type)) = '{txn_type}'"
            for txn_type in transaction_types
        },
    }


def predict_fraud_probabilities(
    transactions: DataFrame,
    reviews: DataFrame,
    train_before: datetime,
    rules: FraudRules = DEFAULT_FRAUD_RULES,
) -> DataFrame:
    """Train on labelled transactions made before `train_before`, then score every transaction."""
    is_before_cutoff = coalesce(
        col("timestamp") < lit(as_utc(train_before)), lit(False)
    )
    features_df = materialize(
        with_deviation_features(_with_fraud_labels(transactions, reviews))
        .withColumn("is_training", is_before_cutoff & all_not_null("is_fraud"))
        .drop(CUSTOMER_FK, BRANCH_FK)
    )
    model = fit_logistic(
        features_df.where("is_training"), fraud_features(rules), "is_fraud"
    )
    return features_df.select(
        "transaction_id",
        "is_fraud",
        "is_training",
        model.probability.alias("fraud_probability"),
    )

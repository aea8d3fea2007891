"""Fraud rules that compare a transaction with the customer's own behaviour.

All rules expect current transactions, deduplicated by id. None requires a customer's full history in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    datediff,
    expr,
    isnull,
    lag,
    to_date,
    trim,
    upper,
)

from ledgerlake.feeds import BRANCH_FK, CUSTOMER_FK
from ledgerlake.functions.contacts import valid_email_or_null, valid_phone_or_null
from ledgerlake.functions.text import normalize_text, concat_distinct_labels
from ledgerlake.functions.times import minutes_between, month_start
from ledgerlake.functions.values import hash_prefixed_keys, all_not_null, to_cents
from ledgerlake.operators.cleaning import normalize_phone
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import Timeline, as_of_join
from ledgerlake.plans.enrichment import alias_branch_columns, alias_customer_columns
from ledgerlake.plans.screening import find_watchlisted_customers
from ledgerlake.rules import (
    DEFAULT_FRAUD_RULES,
    DEFAULT_SEGMENT_RULES,
    FraudRules,
    SegmentRules,
)
from ledgerlake.sources.folders import materialize


def detect_high_velocity(
    transactions: DataFrame, rules: FraudRules = DEFAULT_FRAUD_RULES
) -> DataFrame:
    """Transactions at which the customer's count over the trailing hours, both ends included, is over the limit.

    A busy customer's history is cut into slices, also within a minute, so a task sees a bounded number of rows.
    """
    valid_transactions = transactions.where(all_not_null(CUSTOMER_FK, "timestamp"))
    return (
        Timeline.of(valid_transactions, [CUSTOMER_FK], ["timestamp", "transaction_id"])
        .with_crowding(
            "unix_seconds(timestamp)",
            rules.velocity_hours * 3600,
            rules.velocity_limit,
            "_crowded",
        )
        .rows.where("_crowded")
        .select(transactions.columns)
    )


def detect_unusual_locations(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Return transactions outside the customer's most frequent location, with ties broken by name ascending."""
    with_location = _located(transactions, branches)
    usual_locations = (
        with_location.groupBy(CUSTOMER_FK, "location")
        .count()
        .groupBy(CUSTOMER_FK)
        .agg(expr("min_by(location, struct(-count, location)) AS usual"))
    )
    return (
        lookup_join(with_location, usual_locations, [CUSTOMER_FK])
        .where("location != usual")
        .select(transactions.columns)
    )


def detect_watchlist_transactions(
    transactions: DataFrame, customers: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return transactions of current customers whose name is on the watchlist."""
    watchlisted_ids = alias_customer_columns(
        find_watchlisted_customers(customers, watchlist)
    ).select(CUSTOMER_FK)
    return lookup_join(transactions, watchlisted_ids, [CUSTOMER_FK], "left_semi")


def detect_amount_outliers(
    transactions: DataFrame, rules: FraudRules = DEFAULT_FRAUD_RULES
) -> DataFrame:
    """Return transactions several standard deviations above the mean of the customer's earlier amounts.

    Null timestamps sort last. A later transaction never changes the result for an earlier one.
    """
    order = [isnull("timestamp"), "timestamp", "transaction_id"]
    return (
        Timeline.of(
            transactions.where(all_not_null(CUSTOMER_FK, "amount")),
            [CUSTOMER_FK],
            order,
        )
        .with_earlier_moments("amount")
        .rows.where(f"earlier_count >= {rules.outlier_history}")
        .where(f"amount > earlier_mean + {rules.outlier_deviations} * earlier_stddev")
        .select(transactions.columns)
    )


def detect_structuring(
    transactions: DataFrame, rules: FraudRules = DEFAULT_FRAUD_RULES
) -> DataFrame:
    """Return days on which a customer's transactions, each within the amount limit, exceed it in total."""
    return (
        transactions.where(all_not_null(CUSTOMER_FK, "timestamp"))
        .where(f"amount > 0 AND amount <= {rules.amount_limit}")
        .groupBy(
            CUSTOMER_FK,
            "currency",
            "transaction_type",
            to_date("timestamp").alias("transaction_date"),
        )
        .agg(
            count("*").alias("transaction_count"),
            to_cents(F.sum("amount")).alias("total_amount"),
            F.max("amount").alias("largest_amount"),
        )
        .where(col("total_amount") > rules.amount_limit)
    )


def detect_duplicate_charges(
    transactions: DataFrame, rules: FraudRules = DEFAULT_FRAUD_RULES
) -> DataFrame:
    """Return transactions that repeat a recent one's customer, amount, currency and type under a new id."""
    duplicate_keys = [CUSTOMER_FK, "amount", "currency", "transaction_type"]
    valid_transactions = transactions.where(all_not_null("amount"))
    return _filter_within_minutes_of_previous(
        valid_transactions, duplicate_keys, rules.double_charge_minutes
    ).select(
        "transaction_id",
        CUSTOMER_FK,
        "amount",
        "previous_transaction_id",
        "minutes_apart",
    )


def detect_rapid_location_changes(
    transactions: DataFrame,
    branches: DataFrame,
    rules: FraudRules = DEFAULT_FRAUD_RULES,
) -> DataFrame:
    """Detect impossible travel: transactions at a different location too soon after the customer's previous one."""
    return (
        _filter_within_minutes_of_previous(
            _located(transactions, branches),
            [CUSTOMER_FK],
            rules.travel_minutes,
            carry=["location"],
        )
        .where("location != previous_location")
        .select(
            "transaction_id",
            CUSTOMER_FK,
            "location",
            "previous_transaction_id",
            "previous_location",
            "minutes_apart",
        )
    )


def detect_reactivations(
    transactions: DataFrame, rules: SegmentRules = DEFAULT_SEGMENT_RULES
) -> DataFrame:
    """Return transactions that follow a gap long enough to put the customer in the inactive segment.

    Only the first transaction of a month can follow such a gap, so the window runs over monthly aggregates.
    """
    monthly_activity = (
        transactions.where(all_not_null(CUSTOMER_FK, "timestamp"))
        .groupBy(
            *hash_prefixed_keys(CUSTOMER_FK), month_start("timestamp").alias("month")
        )
        .agg(
            expr("min(struct(timestamp, transaction_id, amount)) AS opening"),
            F.max("timestamp").alias("closing"),
        )
    )
    previous_timestamp = lag("closing").over(
        Window.partitionBy(CUSTOMER_FK).orderBy("month")
    )
    return (
        monthly_activity.withColumn("previous_timestamp", previous_timestamp)
        .select(
            "opening.transaction_id",
            CUSTOMER_FK,
            "opening.timestamp",
            "opening.amount",
            "previous_timestamp",
        )
        .where(
            to_date("previous_timestamp")
            < add_months("timestamp", -rules.inactive_months)
        )
        .withColumn("idle_days", datediff("timestamp", "previous_timestamp"))
    )


def detect_contact_changes(history: DataFrame, online_updates: DataFrame) -> DataFrame:
    """Return email and phone changes per customer, with the time (`changed_at`) and affected fields (`changed`).

    Values come from the customer history and online updates. Each is compared with the last valid value, so
    nulls and placeholders neither trigger nor mask a change. Case and punctuation differences are ignored.
    """
    contact_columns = {"email": valid_email_or_null(), "phone": valid_phone_or_null()}

    def unpivot_valid_contacts(df: DataFrame) -> DataFrame:
        normalized = normalize_phone(df).withColumns(
            {"customer_id": upper(trim("customer_id")), **contact_columns}
        )
        contact_values = normalized.unpivot(
            ["customer_id", "changed_at", "update_id"],
            list(contact_columns),
            "kind",
            "value",
        )
        return contact_values.where(all_not_null("customer_id", "changed_at", "value"))

    def with_previous_value(contact_values: DataFrame) -> DataFrame:
        timeline = Timeline.of(
            contact_values,
            ["customer_id", "kind"],
            ["changed_at", "update_id", "value"],
        )
        return timeline.with_previous("value", "previous").rows

    # Online updates never reach the feed, so a version that repeats the feed's old value must not revert them.
    history_contacts = unpivot_valid_contacts(
        history.selectExpr("*", "valid_from AS changed_at", "bigint(NULL) AS update_id")
    )
    feed_changes = (
        with_previous_value(history_contacts)
        .where("value IS DISTINCT FROM previous")
        .drop("previous")
    )
    return (
        with_previous_value(
            materialize(
                feed_changes.unionByName(
                    unpivot_valid_contacts(
                        online_updates.withColumnRenamed("updated_at", "changed_at")
                    )
                )
            )
        )
        .where("value != previous")
        .groupBy("customer_id", "changed_at")
        .agg(concat_distinct_labels("kind", contact_columns).alias("changed"))
    )


def detect_account_takeovers(
    transactions: DataFrame,
    contact_changes: DataFrame,
    rules: FraudRules = DEFAULT_FRAUD_RULES,
) -> DataFrame:
    """Return possible account takeovers: transfers and withdrawals soon after a `detect_contact_changes` event."""
    contact_changes = contact_changes.selectExpr(
        f"customer_id AS {CUSTOMER_FK}",
        "changed_at AS timestamp",
        "(changed_at, changed) AS change",
    )
    outgoing = transactions.where(
        normalize_text("transaction_type").isin("transfer", "withdrawal")
    )
    return (
        as_of_join(
            outgoing,
            contact_changes,
            CUSTOMER_FK,
            "timestamp",
            "transaction_id",
            "change",
        )
        .where(f"timestamp <= change.changed_at + INTERVAL {rules.takeover_days} DAYS")
        .select("transaction_id", CUSTOMER_FK, "timestamp", "amount", "change.*")
    )


def _located(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    locations = (
        alias_branch_columns(branches)
        .select(BRANCH_FK, "location")
        .where(all_not_null("location"))
    )
    return lookup_join(
        transactions.where(all_not_null(CUSTOMER_FK)), locations, [BRANCH_FK]
    )


def _filter_within_minutes_of_previous(
    transactions: DataFrame,
    keys: Sequence[str],
    max_minutes: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep rows within `max_minutes` of the previous row per key, adding its id and `carry` columns as `previous_*`."""
    lag_columns = ["transaction_id", "timestamp", *carry]
    valid_transactions = transactions.where(all_not_null(CUSTOMER_FK, "timestamp"))
    return (
        Timeline.of(valid_transactions, keys, ["timestamp", "transaction_id"])
        .with_previous(f"struct({', '.join(lag_columns)})", "previous")
        .rows.selectExpr(
            "*", *[f"previous.{column} AS previous_{column}" for column in lag_columns]
        )
        .withColumn(
            "minutes_apart",
            minutes_between("previous_timestamp", "timestamp").try_cast("int"),
        )
        .where(col("minutes_apart") <= max_minutes)
    )

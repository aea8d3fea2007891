"""Gold-layer fraud flags: static rules applied to enriched transactions.

See `plans.fraud` for counterparts that compare a transaction with the customer's own behaviour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, lit, struct, when

from ledgerlake.feeds import CUSTOMER_FK
from ledgerlake.functions.times import as_utc, run_timestamp
from ledgerlake.functions.values import hash_prefixed_keys, all_not_null
from ledgerlake.operators.joins import lookup_join
from ledgerlake.rules import (
    DEFAULT_FRAUD_RULES,
    NEW_LOCATION,
    PATTERN,
    UNUSUAL_AMOUNT,
    VELOCITY,
    WATCHLIST,
    Flag,
    FraudRules,
)


def build_fraud_flags(
    enriched: DataFrame,
    clock: datetime | None = None,
    rules: FraudRules = DEFAULT_FRAUD_RULES,
) -> DataFrame:
    """Build all five flag types. A flag's `timestamp` is the run timestamp, not the transaction time."""
    clock = as_utc(clock)
    velocity_flags = to_flag_rows(
        find_velocity_violations(enriched, rules), VELOCITY, clock
    )
    return build_row_level_flags(enriched, clock, rules).unionByName(velocity_flags)


def build_row_level_conditions(
    rules: FraudRules = DEFAULT_FRAUD_RULES,
) -> dict[Flag, Column]:
    """Return the conditions for the four row-level flags. String comparisons are exact, and nulls never match."""
    watched_names = rules.watched_names
    is_watched = (
        col("_is_watched")
        if isinstance(watched_names, DataFrame)
        else col("customer_name").isin(*watched_names)
    )
    return {
        UNUSUAL_AMOUNT: col("amount") > rules.amount_limit,
        NEW_LOCATION: col("location") != rules.usual_location,
        WATCHLIST: is_watched,
        PATTERN: col("transaction_type") == rules.suspicious_type,
    }


def build_row_level_flags(
    enriched: DataFrame,
    clock: datetime | None = None,
    rules: FraudRules = DEFAULT_FRAUD_RULES,
) -> DataFrame:
    """Emit one flag per row and matching condition, in a single pass over a batch or streaming DataFrame."""
    if isinstance(rules.watched_names, DataFrame):
        watchlist = (
            rules.watched_names.toDF("customer_name")
            .distinct()
            .withColumn("_is_watched", lit(True))
        )
        enriched = lookup_join(enriched, watchlist, ["customer_name"], "left")
    matched_flags = array(
        *[
            when(condition, _build_flag_struct(flag))
            for flag, condition in build_row_level_conditions(rules).items()
        ]
    )
    return _select_flag_columns(
        enriched.select("transaction_id", explode(matched_flags).alias("flag")).where(
            all_not_null("flag")
        ),
        clock,
    )


def find_velocity_violations(
    enriched: DataFrame, rules: FraudRules = DEFAULT_FRAUD_RULES
) -> DataFrame:
    """Return the earliest `transaction_id` for each customer whose row count exceeds the velocity limit."""
    # Skip null ids here rather than with a filter, so Spark can reuse the same input for all five flags.
    sort_key = when(
        all_not_null("transaction_id"),
        struct(isnull("timestamp"), "timestamp", "transaction_id"),
    )
    return (
        enriched.groupBy(*hash_prefixed_keys(CUSTOMER_FK))
        .agg(count("transaction_id").alias("rows"), F.min(sort_key).alias("earliest"))
        .where(col("rows") > rules.velocity_limit)
        .select("earliest.transaction_id")
    )


def to_flag_rows(
    transactions: DataFrame, flag: Flag, clock: datetime | None = None
) -> DataFrame:
    """Emit the given flag for every input row."""
    return _select_flag_columns(
        transactions.select("transaction_id", _build_flag_struct(flag).alias("flag")),
        clock,
    )


def _build_flag_struct(flag: Flag) -> Column:
    return struct(
        lit(flag.flag_id).alias("flag_id"),
        lit(flag.flag_type).alias("flag_type"),
        lit(flag.confidence).alias("confidence_score"),
    )


def _select_flag_columns(flagged: DataFrame, clock: datetime | None) -> DataFrame:
    flagged_at = run_timestamp(clock).alias("timestamp")
    return flagged.select(
        "flag.flag_id",
        "transaction_id",
        "flag.flag_type",
        "flag.confidence_score",
        flagged_at,
    )

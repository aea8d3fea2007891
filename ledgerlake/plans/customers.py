"""Customer reports built from current customers and transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    max_by,
    upper,
    when,
)

from ledgerlake.feeds import CUSTOMER_FK
from ledgerlake.functions.customers import CREDIT_BANDS, parse_normalized_address
from ledgerlake.functions.text import (
    normalize_text,
    concat_distinct_labels,
    concat_matching_labels,
    trim_to_null,
)
from ledgerlake.functions.times import as_utc, month_start
from ledgerlake.functions.values import (
    normalize_currency_code,
    all_not_null,
    sum_or_zero,
    to_cents,
)
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import Timeline
from ledgerlake.plans.enrichment import alias_customer_columns
from ledgerlake.rules import FLAGS, SEGMENTS
from ledgerlake.sources.folders import materialize

NUM_RFM_BUCKETS = 5
CREDIT_TYPES = ("deposit", "refund")
DEBIT_TYPES = ("payment", "withdrawal", "transfer")


def normalize_addresses(customers: DataFrame) -> DataFrame:
    """Parse each customer's distinct addresses into normalized components."""
    return (
        customers.select("customer_id", "address")
        .distinct()
        .withColumns(parse_normalized_address("address"))
    )


def build_customer_profiles(
    customers: DataFrame, transactions: DataFrame, segments: DataFrame, flags: DataFrame
) -> DataFrame:
    """Build one wide row per customer with attributes, activity, main channel, segments and fraud flags.

    Each transaction's flags are packed into a bitmask. It is joined while current transactions are still
    partitioned by id, then aggregated per customer in the same shuffle as the activity metrics.
    """
    bits_by_flag = {
        name: 1 << index
        for index, name in enumerate(sorted(flag.flag_type for flag in FLAGS))
    }
    flag_bit = coalesce(
        *[when(col("flag_type") == name, bit) for name, bit in bits_by_flag.items()]
    )
    flag_masks = flags.groupBy("transaction_id").agg(
        bit_or(flag_bit).alias("flag_bits")
    )
    activity = (
        transactions.withColumnRenamed(CUSTOMER_FK, "customer_id")
        .join(flag_masks, "transaction_id", "left")
        .groupBy("customer_id", "channel")
        .agg(
            count("*").alias("uses"),
            F.sum("amount").alias("amount"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
            bit_or("flag_bits").alias("flag_bits"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("uses").alias("transaction_count"),
            F.sum("amount").alias("total_spent"),
            F.min("earliest").alias("first_transaction"),
            F.max("latest").alias("last_transaction"),
            F.expr(
                "min_by(channel, struct(-uses, channel)) FILTER (WHERE channel IS NOT NULL) AS main_channel"
            ),
            bit_or("flag_bits").alias("flag_bits"),
        )
    )
    segment_names = segments.groupBy("customer_id").agg(
        concat_distinct_labels(
            "segment_name", [segment.name for segment in SEGMENTS]
        ).alias("segments")
    )
    flag_types = concat_matching_labels(
        {
            name: col("flag_bits").bitwiseAND(bit) != 0
            for name, bit in bits_by_flag.items()
        }
    )
    return (
        customers.select("customer_id", "name", "credit_score_category")
        .join(activity, "customer_id", "left")
        .join(segment_names, "customer_id", "left")
        .withColumn("flag_types", flag_types)
        .drop("flag_bits")
        .fillna({"transaction_count": 0, "segments": ""})
    )


def compute_rfm_scores(
    transactions: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM) by percentile rank.

    To avoid a single-partition sort, customers are counted per metric value and a distributed running total
    finds the lower bound of each score. Those twelve thresholds are then applied to every customer.
    """
    metrics = materialize(
        transactions.where(all_not_null(CUSTOMER_FK, "timestamp"))
        .groupBy(CUSTOMER_FK)
        .agg(
            datediff(lit(as_utc(clock).date()), F.max("timestamp")).alias(
                "recency_days"
            ),
            count("*").alias("frequency"),
            to_cents(sum_or_zero("amount")).alias("monetary"),
        )
    )
    ranking_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "monetary_score": col("monetary"),
    }
    value_counts = (
        metrics.select(
            *[
                expr.cast("double").alias(score_name)
                for score_name, expr in ranking_exprs.items()
            ]
        )
        .unpivot([], list(ranking_exprs), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    thresholds = (
        Timeline.of(value_counts, ["score"], ["merit"])
        .with_earlier_total("count", "beaten")
        .rows.groupBy(
            "score",
            F.expr(
                f"1 + {NUM_RFM_BUCKETS} * beaten DIV {max(metrics.count(), 1)} AS grade"
            ),
        )
        .agg(F.min("merit").alias("lowest"))
        .where("grade > 1")
        .collect()
    )
    score_columns = {score_name: lit(1) for score_name in ranking_exprs}
    for score_name, bucket, lower_bound in sorted(thresholds):
        score_columns[score_name] = when(
            ranking_exprs[score_name] >= lower_bound, bucket
        ).otherwise(score_columns[score_name])
    return metrics.withColumns(score_columns)


def compute_running_balances(
    transactions: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Return each completed transaction with the running `balance` after it, per customer and currency.

    Balances start from the latest recorded opening balance, or 0. Ids and currencies are trimmed and
    upper-cased, and transactions with a null currency form a separate balance. Null timestamps sort last.
    `direction` is derived from the transaction type, ignoring the sign of the source amount. Rows with an
    "unknown" direction or a null amount have a null `change` and leave the balance unchanged.
    """
    transaction_type = normalize_text("transaction_type")
    direction = (
        when(transaction_type.isin(*CREDIT_TYPES), "credit")
        .when(transaction_type.isin(*DEBIT_TYPES), "debit")
        .otherwise("unknown")
    )
    account_keys = {
        CUSTOMER_FK: upper(trim_to_null(CUSTOMER_FK)),
        "currency": normalize_currency_code("currency"),
    }
    entries = (
        transactions.where(normalize_text("status") == "completed")
        .withColumns({**account_keys, "direction": direction})
        .where(all_not_null(CUSTOMER_FK))
        .select("transaction_id", *account_keys, "timestamp", "amount", "direction")
        .withColumn(
            "change",
            F.expr(
                "abs(amount) * CASE direction WHEN 'credit' THEN 1 WHEN 'debit' THEN -1 END"
            ),
        )
    )
    latest_opening_balances = (
        opening_balances.where(all_not_null("opening_balance"))
        .withColumnRenamed("customer_id", CUSTOMER_FK)
        .withColumns(account_keys)
        .groupBy(*account_keys)
        .agg(max_by("opening_balance", "balance_id").alias("opening"))
    )
    timeline = Timeline.of(
        entries,
        list(account_keys),
        [isnull("timestamp"), "timestamp", "transaction_id"],
    )
    statement_lines = lookup_join(
        timeline.with_earlier_total("change", "before").rows,
        latest_opening_balances,
        list(account_keys),
        "left",
    )
    balance = to_cents(F.expr("coalesce(opening, 0) + before + coalesce(change, 0)"))
    return statement_lines.select(*entries.columns, balance.alias("balance"))


def compute_cohort_retention(
    customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute monthly active customers and retention for each join-month cohort, starting from that month."""
    cohort_members = (
        alias_customer_columns(customers)
        .select(CUSTOMER_FK, month_start("join_date").alias("cohort_month"))
        .where(all_not_null("cohort_month"))
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_months = (
        transactions.where(all_not_null(CUSTOMER_FK, "timestamp"))
        .groupBy(CUSTOMER_FK, month_start("timestamp").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    activity = (
        active_months.join(cohort_members, CUSTOMER_FK)
        .where("month >= cohort_month")
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since_join"),
        )
        .agg(
            count("*").alias("active_customers"), F.sum("amount").alias("total_amount")
        )
    )
    return activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since_join",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "total_amount",
    )


def count_credit_bands_by_state(customers: DataFrame) -> DataFrame:
    """Count customers by home state, with one column per credit band."""
    category = col("credit_score_category")
    return customers.groupBy(
        parse_normalized_address("address")["state"].alias("state")
    ).agg(
        count("*").alias("customers"),
        *[
            count_if(category == band).alias(band.replace(" ", "_"))
            for band in CREDIT_BANDS
        ],
        count_if(category.isNull()).alias("unscored"),
        avg("credit_score").alias("average_score"),
    )

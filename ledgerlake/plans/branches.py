"""Branch reports built from current transactions. Window functions run only over aggregated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    explode,
    expr,
    from_utc_timestamp,
    hour,
    lit,
    row_number,
    split,
    to_date,
    unix_date,
    weekday,
    when,
)

from ledgerlake.feeds import BRANCH_FK, CUSTOMER_FK
from ledgerlake.functions.times import month_start
from ledgerlake.functions.values import all_not_null, sum_or_zero, to_cents
from ledgerlake.operators.joins import lookup_join
from ledgerlake.plans.enrichment import alias_branch_columns, alias_customer_columns
from ledgerlake.session import shuffle_partitions

# IANA zone names that Spark accepts although the JVM doesn't list them.
_FIXED_OFFSET_ZONES = ["EST", "MST", "HST", "GMT+0", "GMT-0"]


def cube(transactions: DataFrame) -> DataFrame:
    """Build a cube of transaction count, customer count and revenue by branch, channel and month, per currency.

    `rollup_level` is a bitmask that distinguishes subtotals from null values: 4 if branch is rolled up, 2 for
    channel and 1 for month. Each customer's finest-grain aggregates, bounded by the number of branches and
    months, are co-located and rolled up within the partition, so the 8x exploded rows are never shuffled. The
    partition count is explicit because Spark would otherwise coalesce partitions by their size before the explode.
    """
    dimension_bits = {BRANCH_FK: 4, "channel": 2, "transaction_month": 1}
    group_keys = ["currency", "rollup_level", *dimension_bits]
    rollup_columns = {
        name: expr(f"IF(rollup_level & {bit} = 0, {name}, NULL)")
        for name, bit in dimension_bits.items()
    }
    count = F.sum("transaction_count").alias("transaction_count")
    revenue = F.sum("revenue").alias("revenue")
    return (
        transactions.withColumn("transaction_month", month_start("timestamp"))
        .groupBy(CUSTOMER_FK, "currency", *dimension_bits)
        .agg(F.count("*").alias("transaction_count"), F.sum("amount").alias("revenue"))
        .repartition(shuffle_partitions(transactions.sparkSession), CUSTOMER_FK)
        .withColumn("rollup_level", explode(lit(list(range(8)))))
        .withColumns(rollup_columns)
        .groupBy(CUSTOMER_FK, *group_keys)
        .agg(count, revenue)
        .groupBy(group_keys)
        .agg(count, F.count(CUSTOMER_FK).alias("customer_count"), revenue)
    )


def rank_top_customers(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top known customers by spend at each known branch, with their share of its transactions."""
    customer_spend = transactions.groupBy(BRANCH_FK, CUSTOMER_FK).agg(
        to_cents(sum_or_zero("amount")).alias("total_spent"),
        F.count("*").alias("transaction_count"),
    )
    matched_spend = lookup_join(
        customer_spend,
        alias_customer_columns(customers).select(CUSTOMER_FK, "customer_name"),
        [CUSTOMER_FK],
    )
    branch_counts = matched_spend.groupBy(BRANCH_FK).agg(
        F.sum("transaction_count").alias("branch_count")
    )
    # Spark also applies the rank limit before the shuffle, so a skewed branch shuffles few rows per map task.
    rank = row_number().over(
        Window.partitionBy(BRANCH_FK).orderBy(desc("total_spent"), CUSTOMER_FK)
    )
    return (
        matched_spend.withColumn("spend_rank", rank)
        .where(col("spend_rank") <= top_n)
        .join(branch_counts, BRANCH_FK)
        .join(alias_branch_columns(branches), BRANCH_FK)
        .selectExpr(
            f"{BRANCH_FK} AS branch_id",
            "branch_name",
            "spend_rank",
            f"{CUSTOMER_FK} AS customer_id",
            "customer_name",
            "total_spent",
            "transaction_count",
            "transaction_count / branch_count AS transaction_share",
        )
    )


def compute_daily_revenue_trend(transactions: DataFrame) -> DataFrame:
    """Compute daily revenue per branch with its 7-day moving average, month-to-date total and 7-day lag.

    Days without transactions produce no row and count as zero revenue.
    """
    daily_window = Window.partitionBy(BRANCH_FK).orderBy(unix_date("transaction_date"))
    month_window = Window.partitionBy(
        BRANCH_FK, month_start("transaction_date")
    ).orderBy("transaction_date")
    revenue = F.sum("revenue")
    return (
        transactions.where(all_not_null(BRANCH_FK, "timestamp"))
        .groupBy(BRANCH_FK, to_date("timestamp").alias("transaction_date"))
        .agg(
            F.count("*").alias("transaction_count"),
            sum_or_zero("amount").alias("revenue"),
        )
        .withColumns(
            {
                "average_7_days": revenue.over(daily_window.rangeBetween(-6, 0)) / 7,
                "month_to_date": revenue.over(month_window),
                "week_before": coalesce(
                    revenue.over(daily_window.rangeBetween(-7, -7)), lit(0.0)
                ),
            }
        )
    )


def aggregate_by_local_hour(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Aggregate transactions by weekday (1 is Monday) and hour in each branch's local time zone.

    Weekday and hour are null if the timestamp is null or the branch's time zone is not a valid IANA name.
    """
    is_valid_timezone = array_contains(
        split(lit(",".join(_get_supported_timezones(branches.sparkSession))), ","),
        col("timezone"),
    )
    branch_timezones = alias_branch_columns(branches).select(
        BRANCH_FK, when(is_valid_timezone, col("timezone")).alias("zone")
    )
    return (
        lookup_join(transactions, branch_timezones, [BRANCH_FK])
        .withColumn("local_time", from_utc_timestamp("timestamp", col("zone")))
        .groupBy(
            col(BRANCH_FK).alias("branch_id"),
            (weekday("local_time") + 1).alias("local_weekday"),
            hour("local_time").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def _get_supported_timezones(spark: SparkSession) -> list[str]:
    """List the IANA zones the JVM supports. Spark has no function to validate a name and fails on unknown ones."""
    java = spark._jvm.java
    names = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return [
        name for name in names if not name.startswith("SystemV/")
    ] + _FIXED_OFFSET_ZONES

"""Data quality checks on raw rows, and bronze-to-gold reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    nullifzero,
    percentile,
    sequence,
    to_date,
    weekday,
    when,
)
from pyspark.sql.types import StringType, StructField

from ledgerlake.feeds import (
    BRANCH_FK,
    CUSTOMER_FK,
    LOAD_TIME,
    LOCAL_LOAD_TIME,
    TRANSACTIONS,
    Feed,
)
from ledgerlake.functions.text import is_blank, concat_matching_labels
from ledgerlake.functions.times import as_utc, minutes_between, parse_time
from ledgerlake.functions.values import finite_or_null, all_not_null
from ledgerlake.operators.joins import lookup_join, union_all
from ledgerlake.plans.enrichment import alias_branch_columns, alias_customer_columns

LATE_THRESHOLD_MINUTES = 2880


def _parse_expressions(*expressions: str) -> list[Column]:
    return [expr(expression) for expression in expressions]


def with_failure_reasons(raw_transactions: DataFrame) -> DataFrame:
    """Add `reasons`: a comma-separated list of failed checks, or an empty string for a valid transaction."""
    event_time = parse_time("timestamp")
    checks = {
        "missing_id": is_blank("transaction_id"),
        "missing_customer": is_blank(CUSTOMER_FK),
        "missing_branch": is_blank(BRANCH_FK),
        "missing_amount": finite_or_null("amount").isNull(),
        "bad_currency": isnull("currency") | ~col("currency").rlike(r"\A[A-Z]{3}\z"),
        "bad_timestamp": event_time.isNull(),
        "future_timestamp": event_time > col(LOAD_TIME),
    }
    return raw_transactions.withColumn("reasons", concat_matching_labels(checks))


def _with_match_counts(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Add `customer_rows` and `branch_rows`: how many rows the gold join would match, or null if none."""
    branch_counts = (
        alias_branch_columns(branches)
        .groupBy(BRANCH_FK)
        .agg(count("*").alias("branch_rows"))
    )
    customer_counts = (
        alias_customer_columns(customers)
        .groupBy(CUSTOMER_FK)
        .agg(count("*").alias("customer_rows"))
    )
    return lookup_join(
        lookup_join(transactions, branch_counts, [BRANCH_FK], "left"),
        customer_counts,
        [CUSTOMER_FK],
        "left",
    )


def find_unmatched_transactions(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return silver transactions that the gold join drops, marking each foreign key "ok", "missing" or "unknown"."""

    def get_match_status(join_key: str, count_column: str) -> Column:
        return (
            when(isnull(join_key), "missing")
            .when(isnull(count_column), "unknown")
            .otherwise("ok")
        )

    return (
        _with_match_counts(transactions, customers, branches)
        .where(~all_not_null("customer_rows", "branch_rows"))
        .select(
            "transaction_id",
            CUSTOMER_FK,
            BRANCH_FK,
            "amount",
            "timestamp",
            LOCAL_LOAD_TIME,
            get_match_status(CUSTOMER_FK, "customer_rows").alias("customer_match"),
            get_match_status(BRANCH_FK, "branch_rows").alias("branch_match"),
        )
    )


def reconcile(
    raw_transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Reconcile row counts and amounts per load across silver deduplication and gold join drops and fan-out.

    Gold counts are derived without building the gold rows: each silver row yields its customer match count
    times its branch match count.
    """
    deduplicated = raw_transactions.groupBy(raw_transactions.columns).agg(
        count("*").alias("copies")
    )
    return (
        _with_match_counts(deduplicated, customers, branches)
        .withColumn("gold", expr("customer_rows * branch_rows"))
        .groupBy(LOAD_TIME)
        .agg(
            *_parse_expressions(
                "sum(copies) AS bronze_rows",
                "sum(copies - 1) AS duplicate_rows",
                "count(*) AS silver_rows",
                "count_if(gold IS NULL) AS unmatched_rows",
                "coalesce(sum(gold - 1), 0) AS extra_rows",
                "coalesce(sum(gold), 0) AS gold_rows",
                "coalesce(sum(amount), 0) AS silver_amount",
                "coalesce(sum(amount) FILTER (WHERE gold IS NULL), 0) AS unmatched_amount",
                "coalesce(sum(amount * gold), 0) AS gold_amount",
            )
        )
    )


def profile_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return row, null and exact distinct counts per feed column, plus padded count and max length for strings.

    Each column is scanned and aggregated separately, which amounts to a single pass over a columnar file.
    """
    return union_all(_profile_column(raw, feed.folder, field) for field in feed.schema)


def _profile_column(raw: DataFrame, table_name: str, field: StructField) -> DataFrame:
    padded_count_sql = "coalesce(sum(copies) FILTER (WHERE value != trim(value)), 0)"
    max_length_sql = "max(length(value))"
    if field.dataType != StringType():
        padded_count_sql = "bigint(NULL)"
        max_length_sql = "int(NULL)"
    return (
        raw.groupBy(field.name)
        .count()
        .toDF("value", "copies")
        .selectExpr(
            f"'{table_name}' AS table_name",
            f"'{field.name}' AS column_name",
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(copies) FILTER (WHERE value IS NULL), 0) AS null_count",
            "count(value) AS distinct_count",
            f"{padded_count_sql} AS padded_count",
            f"{max_length_sql} AS max_length",
        )
    )


def compute_arrival_delays(
    raw_transactions: DataFrame, late_minutes: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Summarize the delay in minutes from event time to load time for each load's distinct transactions.

    The percentiles are exact. They are computed from a per-minute histogram of delays, so the transactions
    themselves are never sorted, however large the load.
    """
    delay = minutes_between(parse_time("timestamp"), LOAD_TIME).alias("delay")
    load_window = Window.partitionBy(LOAD_TIME)
    valid_delay_count = expr("sum(IF(delay >= 0, count, NULL))")
    return (
        raw_transactions.distinct()
        .groupBy(LOAD_TIME, delay)
        .count()
        .withColumns(
            {
                "so_far": valid_delay_count.over(load_window.orderBy("delay")),
                "arrived": valid_delay_count.over(load_window),
            }
        )
        .groupBy(LOAD_TIME)
        .agg(
            *_parse_expressions(
                "sum(count) AS row_count",
                "sum(IF(delay IS NULL, count, 0)) AS unreadable_rows",
                "sum(IF(delay < 0, count, 0)) AS future_rows",
                f"sum(IF(delay > {late_minutes}, count, 0)) AS late_rows",
                "min(delay) FILTER (WHERE 2 * so_far >= arrived) AS median_delay",
                "min(delay) FILTER (WHERE 100 * so_far >= 99 * arrived) AS p99_delay",
                "max(delay) FILTER (WHERE delay >= 0) AS max_delay",
            )
        )
    )


def compute_load_volumes(
    raw: DataFrame,
    clock: datetime | None = None,
    lookback_weeks: int = 4,
    factor: float = 1.5,
) -> DataFrame:
    """Count rows loaded per day from the first load through `clock`, to detect missed or duplicated loads.

    `usual_rows` is the median load size on the same weekday over the previous `lookback_weeks`. A day's `verdict`
    is "missing" if it has no rows, "low" or "high" if it is off by a ratio above `factor`, and "ok" otherwise.
    """
    daily_counts = raw.groupBy(to_date(LOAD_TIME).alias("load_date")).agg(
        count("*").alias("row_count")
    )
    end_date = greatest(F.max("load_date"), lit(as_utc(clock).date()))
    date_spine = daily_counts.select(
        explode(sequence(F.min("load_date"), end_date)).alias("load_date")
    )
    lookback_window = (
        Window.partitionBy(weekday("load_date"))
        .orderBy("load_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    verdict_sql = f"""
        CASE WHEN row_count = 0 THEN 'missing' WHEN row_count * {factor} < usual_rows THEN 'low'
        WHEN row_count > usual_rows * {factor} THEN 'high' ELSE 'ok' END
    """
    return (
        date_spine.join(daily_counts, "load_date", "left")
        .fillna(0)
        .withColumn(
            "usual_rows", percentile(nullifzero("row_count"), 0.5).over(lookback_window)
        )
        .withColumn("verdict", expr(verdict_sql))
    )


def find_id_conflicts(raw_transactions: DataFrame) -> DataFrame:
    """Return transaction ids delivered with conflicting values, and the columns that differ."""
    conflict_conditions = {
        column: expr(
            f"min(`{column}`) != max(`{column}`) OR count(`{column}`) BETWEEN 1 AND count(*) - 1"
        )
        for column in TRANSACTIONS.columns[1:]
    }
    # Filter to duplicate ids first: they are rare, and finding them scans only one column.
    duplicate_ids = (
        raw_transactions.groupBy("transaction_id")
        .count()
        .where("count > 1")
        .drop("count")
    )
    return (
        lookup_join(raw_transactions, duplicate_ids, ["transaction_id"], "left_semi")
        .groupBy(TRANSACTIONS.columns)
        .agg(
            count("*").alias("copies"),
            F.min(LOAD_TIME).alias("earliest"),
            F.max(LOAD_TIME).alias("latest"),
        )
        .groupBy("transaction_id")
        .agg(
            count("*").alias("versions"),
            F.sum("copies").alias("deliveries"),
            concat_matching_labels(conflict_conditions).alias("differing_columns"),
            F.min("earliest").alias("first_seen"),
            F.max("latest").alias("last_seen"),
        )
        .where("versions > 1")
    )

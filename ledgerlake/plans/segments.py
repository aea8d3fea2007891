"""Rule-based customer segmentation, segment overlap, and membership changes over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from ledgerlake.feeds import CUSTOMER_FK
from ledgerlake.functions.times import as_utc
from ledgerlake.functions.values import all_not_null, to_cents
from ledgerlake.rules import (
    CREDIT_RISK,
    DEFAULT_SEGMENT_RULES,
    HIGH_VALUE,
    INACTIVE,
    LOYAL,
    NEW_USER,
    SEGMENTS,
    Segment,
    SegmentRules,
)


def assign_segments(
    transactions: DataFrame,
    customers: DataFrame,
    clock: datetime | None = None,
    rules: SegmentRules = DEFAULT_SEGMENT_RULES,
) -> DataFrame:
    """Return one row for each segment a customer belongs to, scanning each silver table once."""
    clock = as_utc(clock)
    return assign_activity_segments(transactions, clock, rules).unionByName(
        assign_attribute_segments(customers, clock, rules)
    )


def assign_activity_segments(
    transactions: DataFrame,
    clock: datetime,
    rules: SegmentRules = DEFAULT_SEGMENT_RULES,
) -> DataFrame:
    """Assign the high-value and inactive segments by the transactions' customer id, including unknown ids."""
    as_of_date = lit(as_utc(clock).date())
    activity = transactions.groupBy(col(CUSTOMER_FK).alias("customer_id")).agg(
        F.sum("amount").alias("total"), F.max("timestamp").alias("latest")
    )
    conditions = {
        HIGH_VALUE: to_cents("total") > rules.high_value_total,
        INACTIVE: col("latest") < add_months(as_of_date, -rules.inactive_months),
    }
    return _build_membership_rows(activity, conditions, clock)


def assign_attribute_segments(
    customers: DataFrame, clock: datetime, rules: SegmentRules = DEFAULT_SEGMENT_RULES
) -> DataFrame:
    """Assign the new-user, credit-risk and loyal segments, evaluating each customer row independently."""
    as_of_date = lit(as_utc(clock).date())
    join_date = col("join_date")
    conditions = {
        NEW_USER: join_date >= add_months(as_of_date, -rules.new_user_months),
        CREDIT_RISK: col("credit_score") < rules.credit_risk_score,
        LOYAL: join_date < date_sub(as_of_date, rules.loyal_days),
    }
    return _build_membership_rows(customers, conditions, clock)


def _build_membership_rows(
    df: DataFrame, conditions: Mapping[Segment, Column], clock: datetime
) -> DataFrame:
    def build_segment_struct(segment: Segment) -> Column:
        return struct(
            lit(segment.name).alias("segment_name"),
            lit(segment.description).alias("segment_description"),
        )

    matched_segments = array(
        *[
            when(condition, build_segment_struct(segment))
            for segment, condition in conditions.items()
        ]
    )
    last_update = lit(as_utc(clock)).alias("last_update")
    return df.select("customer_id", inline(matched_segments), last_update).where(
        all_not_null("segment_name")
    )


def get_distinct_members(segments: DataFrame) -> DataFrame:
    return (
        segments.where(all_not_null("customer_id"))
        .select("customer_id", "segment_name")
        .distinct()
    )


def compute_segment_overlap(segments: DataFrame, transactions: DataFrame) -> DataFrame:
    """For each ordered pair of segments, count the shared members and sum their transaction amounts.

    Customers are pre-aggregated by their combination of segments, so pairs are formed from at most 31 rows.
    """
    segment_name = col("segment_name")
    combination = array_compact(
        array(
            *[
                when(bool_or(segment_name == segment.name), segment.name)
                for segment in SEGMENTS
            ]
        )
    )
    spending = transactions.selectExpr(f"{CUSTOMER_FK} AS customer_id", "amount")
    combinations = (
        segments.select("customer_id", "segment_name")
        .unionByName(spending, allowMissingColumns=True)
        .where(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(combination.alias("names"), F.sum("amount").alias("amount"))
        .groupBy("names")
        .agg(count("*").alias("customers"), F.sum("amount").alias("amount"))
    )
    # A segment overlaps most with itself, so its maximum overlap equals its size.
    segment_a_size = F.max("customers").over(Window.partitionBy("segment_a"))
    return (
        combinations.withColumn("segment_a", explode("names"))
        .withColumn("segment_b", explode("names"))
        .groupBy("segment_a", "segment_b")
        .agg(
            F.sum("customers").alias("customers"), F.sum("amount").alias("total_amount")
        )
        .withColumn("share_of_a", col("customers") / segment_a_size)
        .select("segment_a", "segment_b", "customers", "share_of_a", "total_amount")
    )


def compute_membership_changes(
    snapshots: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Count members per snapshot date and segment, and how many entered or left since the previous snapshot."""
    dates = sorted(dates)
    snapshot_index = array_position(lit(dates), col("snapshot_date"))
    is_retained = (
        lag("place").over(
            Window.partitionBy("segment_name", "customer_id").orderBy("place")
        )
        == snapshot_index - 1
    )
    memberships = (
        snapshots.where(col("snapshot_date").isin(dates))
        .withColumn("place", snapshot_index)
        .select(
            "snapshot_date", "segment_name", "customer_id", is_retained.alias("stayed")
        )
    )
    # Add a placeholder row with a null customer for every date and segment, to keep empty segments in the result.
    pairs = [
        {"snapshot_date": day, "segment_name": segment.name}
        for day in dates
        for segment in SEGMENTS
    ]
    placeholders = snapshots.sparkSession.createDataFrame(pa.Table.from_pylist(pairs))
    previous_count = lag("members", default=0).over(
        Window.partitionBy("segment_name").orderBy("snapshot_date")
    )
    return (
        memberships.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("snapshot_date", "segment_name")
        .agg(count("customer_id").alias("members"), count_if("stayed").alias("stayed"))
        .withColumn("previous", previous_count)
        .selectExpr(
            "snapshot_date",
            "segment_name",
            "members",
            "members - stayed AS entered",
            "previous - stayed AS departed",
        )
    )

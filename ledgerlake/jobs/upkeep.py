"""Idempotent batch jobs that incrementally update warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc_nulls_last,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from ledgerlake.feeds import LOCAL_LOAD_TIME
from ledgerlake.functions.times import as_utc, run_timestamp, month_label
from ledgerlake.functions.values import hash_prefixed_keys, all_not_null
from ledgerlake.operators.cleaning import loaded_before
from ledgerlake.operators.joins import union_all
from ledgerlake.plans.segments import assign_segments, get_distinct_members
from ledgerlake.rules import DEFAULT_SEGMENT_RULES, SegmentRules
from ledgerlake.sources.merging import BATCH_ID_COLUMN, ChangeLog
from ledgerlake.sources.warehouse import Table, Warehouse


def append_to_monthly_partitions(
    warehouse: Warehouse, silver_transactions: DataFrame
) -> Table:
    """Append complete loads of silver transactions to a table partitioned by event month.

    Existing files are never rewritten. Incoming rows are compared, preserving duplicates, with the rows
    already stored for the same months and loads, and only the missing ones are appended.
    """
    table = warehouse.table("silver", "transactions_by_month", "transaction_month")
    incoming_df = silver_transactions.withColumn(
        "transaction_month", month_label("timestamp")
    )
    table.create(incoming_df.schema)
    # A failed run may have written files without registering their partition in the catalog.
    warehouse.spark.catalog.recoverPartitions(table.identifier)
    existing_df = table.read()
    if existing_df.isEmpty():
        return table.write(incoming_df.hint("rebalance", "transaction_month"), "append")

    months, min_load_micros = incoming_df.agg(
        collect_set("transaction_month"), unix_micros(F.min(LOCAL_LOAD_TIME))
    ).first()
    if not months:
        return table
    overlapping_df = existing_df.where(col("transaction_month").isin(months))
    missing_df = incoming_df.exceptAll(
        overlapping_df.where(
            f"{LOCAL_LOAD_TIME} >= timestamp_micros({min_load_micros})"
        )
    )
    return table.write(missing_df.hint("rebalance", "transaction_month"), "append")


def merge_flag_cases(
    warehouse: Warehouse, flags: DataFrame, clock: datetime
) -> ChangeLog:
    """Upsert all flags from one run into the case table, which has one row per transaction and flag.

    A new flag opens a case, an existing flag refreshes it, and a case whose flag is no longer raised is closed.
    Replaying an older run after a newer one does not reopen or close any case.
    """
    keys = ["transaction_id", "flag_id"]
    cases = ChangeLog(warehouse.table("gold", "fraud_cases"), keys)
    run_ts = run_timestamp(clock)
    raised_df = flags.where(all_not_null("transaction_id")).select(
        *keys, "flag_type", "confidence_score"
    )
    cases.create(
        raised_df.withColumns(
            {
                "first_flagged_at": run_ts,
                "last_flagged_at": run_ts,
                "is_active": lit(True),
            }
        ).schema
    )
    batch_id = cases.next_batch()

    # A single shuffle groups each case's change log entries, newest first, followed by this run's flags.
    case_window = Window.partitionBy(*hash_prefixed_keys(*keys)).orderBy(
        desc_nulls_last(BATCH_ID_COLUMN)
    )
    unbounded_window = case_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    incoming_flag = when(
        isnull(BATCH_ID_COLUMN), struct("flag_type", "confidence_score")
    )
    latest_df = (
        cases.before(batch_id)
        .unionByName(raised_df, allowMissingColumns=True)
        .repartition(*keys)
        .withColumns(
            {
                "place": row_number().over(case_window),
                "flag": last(incoming_flag).over(unbounded_window),
            }
        )
        .where("place = 1")
    )
    is_raised = isnotnull("flag")
    updates = {
        "flag_type": coalesce("flag.flag_type", "flag_type"),
        "confidence_score": coalesce("flag.confidence_score", "confidence_score"),
        "first_flagged_at": least("first_flagged_at", when(is_raised, run_ts)),
        "last_flagged_at": greatest("last_flagged_at", when(is_raised, run_ts)),
        "is_active": when(col("last_flagged_at") >= run_ts, col("is_active")).otherwise(
            is_raised
        ),
    }
    is_unchanged = struct(*updates).eqNullSafe(
        struct(*[value.alias(name) for name, value in updates.items()])
    )
    cases.upsert(
        batch_id,
        latest_df.where(~is_unchanged).withColumns(updates).select(*keys, *updates),
    )
    return cases


def snapshot_segments(
    warehouse: Warehouse,
    silver_transactions: DataFrame,
    silver_customers: DataFrame,
    as_of_times: Sequence[datetime],
    rules: SegmentRules = DEFAULT_SEGMENT_RULES,
) -> Table:
    """Write a point-in-time snapshot of segment membership for each as-of time, partitioned by date.

    Only the partitions for those dates are overwritten.
    """
    table = warehouse.table("gold", "segment_snapshots", "snapshot_date")

    def build_snapshot(clock: datetime) -> DataFrame:
        is_loaded = loaded_before(clock)
        segments_df = assign_segments(
            silver_transactions.where(is_loaded),
            silver_customers.where(is_loaded),
            clock,
            rules,
        )
        return get_distinct_members(segments_df).withColumn(
            "snapshot_date", lit(as_utc(clock).date())
        )

    snapshots_df = union_all(build_snapshot(clock) for clock in as_of_times).persist()
    try:
        table.write(snapshots_df.hint("rebalance", "snapshot_date"))
        written_dates = {
            day for (day,) in snapshots_df.select("snapshot_date").distinct().collect()
        }
    finally:
        snapshots_df.unpersist()
    # Dynamic partition overwrite skips dates with no rows, so clear those partitions explicitly.
    for day in {as_utc(clock).date() for clock in as_of_times} - written_dates:
        table.empty_partition(str(day))
    return table

"""Streaming transaction aggregates: row counts, hourly totals and customer sessions.

Transactions can arrive a year late, so none of these streams uses a watermark. Late rows update the
published results instead of being dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_trunc, expr, lower, to_date, unix_date
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.feeds import CUSTOMER_FK
from ledgerlake.functions.times import parse_time
from ledgerlake.functions.values import all_not_null
from ledgerlake.operators.cleaning import parse_time_column
from ledgerlake.operators.duplicates import drop_duplicate_rows
from ledgerlake.sources.folders import materialized
from ledgerlake.sources.merging import ChangeLog, filter_matching_rows
from ledgerlake.sources.warehouse import Table
from ledgerlake.streaming.redelivery import first_deliveries
from ledgerlake.streaming.runner import (
    AVAILABLE_NOW,
    IncrementalTable,
    MergedTable,
    TriggerConfig,
)


def deduplicate_customer_events(raw: DataFrame) -> DataFrame:
    """Return distinct non-null (customer, transaction ID, timestamp) rows, ignoring redeliveries and status changes."""
    events = raw.select(
        CUSTOMER_FK, "transaction_id", parse_time("timestamp").alias("timestamp")
    )
    return drop_duplicate_rows(events.where(all_not_null(*events.columns)))


class WindowTable(MergedTable):
    """Base class for tables of time-windowed aggregates."""

    def _upsert_windows(
        self, windows: DataFrame, pace: TriggerConfig
    ) -> StreamingQuery:
        """Start a query that upserts each updated window of a streaming aggregate."""
        self.log.create(windows.schema)
        return self._for_each_batch(
            windows,
            lambda batch, batch_id: self.log.upsert(batch_id, batch),
            pace,
            "update",
        )


@dataclass(frozen=True)
class RowCounts(IncrementalTable):
    """Single-row gold table with a stream's row counts before and after deduplication."""

    @property
    def table(self) -> Table:
        return self.warehouse.table("gold", "stream_row_counts")

    def start(
        self, raw: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        # Union all input rows (kept = false) with the deduplicated rows (kept = true) to count both.
        counts = self._count(
            raw.selectExpr("false AS kept").union(
                drop_duplicate_rows(raw).selectExpr("true")
            )
        )
        self.table.create(counts.schema)
        if not self.table.read().inputFiles():
            self.table.write(
                self._count(self.warehouse.spark.range(0).selectExpr("false AS kept"))
            )
        return self._for_each_batch(
            counts, lambda batch, _: self.table.write(batch), pace, "complete"
        )

    @staticmethod
    def _count(flagged_rows: DataFrame) -> DataFrame:
        return flagged_rows.selectExpr(
            "count_if(NOT kept) AS rows_read", "count_if(kept) AS rows_kept"
        ).selectExpr("*", "rows_read - rows_kept AS rows_dropped")


@dataclass(frozen=True)
class HourlyChannelTotals(WindowTable):
    """Gold table of hourly counts and amounts per channel and status. Redelivered records are counted once."""

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(
            self.warehouse.table("gold", "channel_hours"),
            ["window_start", "channel", "status"],
        )

    def start(
        self, raw: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        window_start = date_trunc("hour", "timestamp").alias("window_start")
        hourly_totals = (
            parse_time_column(first_deliveries(raw), "timestamp")
            .where(all_not_null("timestamp"))
            .groupBy(window_start, lower("channel").alias("channel"), "status")
            .agg(
                count("*").alias("transaction_count"),
                F.sum("amount").alias("total_amount"),
            )
        )
        return self._upsert_windows(hourly_totals, pace)


@dataclass(frozen=True)
class CustomerSessions(MergedTable):
    """Gold table of customer sessions, in which consecutive events are at most `gap_minutes` apart.

    Spark's built-in session windows require a watermark and process all of a customer's events in one task.
    Instead, each batch is pre-aggregated into gap-sized time buckets, which can never contain two sessions.
    Only these partial sessions, whose count is bounded by the time range, are merged with nearby stored sessions.
    """

    gap_minutes: int = 30

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(
            self.warehouse.table("gold", "customer_sessions"),
            [CUSTOMER_FK, "session_start"],
        )

    def start(
        self, raw: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        events = deduplicate_customer_events(raw)
        self.log.create(self._pieces(events).schema)
        return self._for_each_batch(events, self._apply, pace)

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        with materialized(
            self._pieces(events), self.warehouse.spark
        ) as partial_sessions:
            affected = self._near(self.log.before(batch_id), partial_sessions)
            self.log.revise(
                batch_id,
                affected,
                lambda stored: self._joined_up(stored.unionByName(partial_sessions)),
            )

    def _near(self, entries: DataFrame, partial_sessions: DataFrame) -> DataFrame:
        """Return the log entries that could merge with a partial session, based on its start date.

        Sessions only grow, so if any entry for a session matches, its latest entry matches too.
        """
        gap = f"INTERVAL {self.gap_minutes} MINUTES"
        first_day = f"unix_date(date(session_start - 2 * {gap}))"
        last_day = f"unix_date(date(session_end + {gap}))"
        days = expr(f"explode(sequence({first_day}, {last_day}))")
        start_days = partial_sessions.withColumn(
            "day", unix_date(to_date("session_start"))
        )
        return filter_matching_rows(
            entries.withColumn("day", days), start_days, ["day", CUSTOMER_FK]
        ).drop("day")

    def _pieces(self, events: DataFrame) -> DataFrame:
        time_bucket = expr(
            f"floor(unix_seconds(timestamp) / {self.gap_minutes * 60}) AS slot"
        )
        return (
            events.groupBy(CUSTOMER_FK, time_bucket)
            .agg(
                F.min("timestamp").alias("session_start"),
                F.max("timestamp").alias("session_end"),
                count("*").alias("transaction_count"),
            )
            .drop("slot")
        )

    def _joined_up(self, partial_sessions: DataFrame) -> DataFrame:
        customer_window = Window.partitionBy(CUSTOMER_FK).orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_start = expr(
            f"IF(session_start <= busy_until + INTERVAL {self.gap_minutes} MINUTES, NULL, session_start)"
        )
        return (
            partial_sessions.withColumn("busy_until", max_previous_end)
            .withColumn("session_start", F.max(new_start).over(customer_window))
            .groupBy(CUSTOMER_FK, "session_start")
            .agg(
                F.max("session_end").alias("session_end"),
                F.sum("transaction_count").alias("transaction_count"),
            )
        )

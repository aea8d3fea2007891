"""Streaming alerts for transaction velocity, high-value customers and unsettled payments."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlake.feeds import CUSTOMER_FK, LOAD_TIME
from ledgerlake.functions.values import (
    hash_prefixed_keys,
    all_not_null,
    sum_or_zero,
    to_cents,
)
from ledgerlake.rules import (
    DEFAULT_FRAUD_RULES,
    DEFAULT_SEGMENT_RULES,
    FraudRules,
    SegmentRules,
)
from ledgerlake.sources.merging import BATCH_ID_COLUMN, ChangeLog, filter_matching_rows
from ledgerlake.sources.warehouse import Table
from ledgerlake.streaming.activity import deduplicate_customer_events
from ledgerlake.streaming.runner import AVAILABLE_NOW, MergedTable, TriggerConfig


@dataclass(frozen=True)
class VelocityAlerts(MergedTable):
    """Gold table of sliding windows in which a customer's event count exceeds the velocity limit.

    An alert is written by the first batch in which a window exceeds the limit, and later events update its count.
    Each event is counted in one time bucket. Windows are summed from the buckets and stored only if they alert.
    """

    rules: FraudRules = DEFAULT_FRAUD_RULES
    slide_hours: int = 6

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(
            self.warehouse.table("gold", "velocity_alerts"),
            [CUSTOMER_FK, "window_start"],
        )

    @property
    def slots(self) -> Table:
        """New event counts per batch, customer and time bucket. `slot` is the bucket start in epoch seconds."""
        return self.warehouse.table("silver", "velocity_slots", BATCH_ID_COLUMN)

    def start(
        self, raw: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        events = deduplicate_customer_events(raw)
        self.slots.create(self._counted(events, 0).schema)
        self.log.create(self._alerts(0).schema)
        return self._for_each_batch(events, self._apply, pace)

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        self.slots.write(self._counted(events, batch_id))
        self.log.upsert(batch_id, self._alerts(batch_id))

    def _counted(self, events: DataFrame, batch_id: int) -> DataFrame:
        epoch_secs = unix_seconds("timestamp")
        bucket_secs = 3600 * math.gcd(self.rules.velocity_hours, self.slide_hours)
        counts = events.groupBy(
            CUSTOMER_FK, (epoch_secs - pmod(epoch_secs, bucket_secs)).alias("slot")
        ).count()
        return counts.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))

    def _alerts(self, batch_id: int) -> DataFrame:
        """The windows over the limit to which a batch has added events."""
        buckets = self.slots.read().where(col(BATCH_ID_COLUMN) <= batch_id)
        is_new = col(BATCH_ID_COLUMN) == batch_id
        customer_buckets = buckets.join(
            buckets.where(is_new).select(CUSTOMER_FK).distinct(),
            CUSTOMER_FK,
            "left_semi",
        )
        # This range covers every window containing a bucket, so prune buckets whose range total is within the limit.
        range_secs = 3600 * self.rules.velocity_hours - 1
        range_window = (
            Window.partitionBy(*hash_prefixed_keys(CUSTOMER_FK))
            .orderBy("slot")
            .rangeBetween(-range_secs, range_secs)
        )
        sliding_window = window(
            "time", f"{self.rules.velocity_hours} hours", f"{self.slide_hours} hours"
        )
        return (
            customer_buckets.repartition(CUSTOMER_FK)
            .withColumns(
                {
                    "nearby": F.sum("count").over(range_window),
                    "time": timestamp_seconds("slot"),
                }
            )
            .where(col("nearby") > self.rules.velocity_limit)
            .groupBy(CUSTOMER_FK, sliding_window)
            .agg(
                F.sum("count").alias("transaction_count"),
                F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN),
            )
            .where(is_new & (col("transaction_count") > self.rules.velocity_limit))
            .selectExpr(
                CUSTOMER_FK,
                "window.start AS window_start",
                "window.end AS window_end",
                "transaction_count",
            )
        )


@dataclass(frozen=True)
class HighValueAlerts(MergedTable):
    """Gold table with one alert per customer, raised at the first load where their total exceeds the threshold.

    Batches must contain complete loads, in order. Exact duplicates belong to the same load, so they are
    removed within the batch and the only state required is one running total per customer.
    """

    rules: SegmentRules = DEFAULT_SEGMENT_RULES

    needs_loads_in_order = True

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(
            self.warehouse.table("gold", "high_value_alerts"),
            [CUSTOMER_FK],
            ["raised_by"],
        )

    @property
    def totals(self) -> ChangeLog:
        return ChangeLog(
            self.warehouse.table("silver", "customer_running_totals"), [CUSTOMER_FK]
        )

    @property
    def logs(self) -> list[ChangeLog]:
        return [self.log, self.totals]

    def start(
        self, raw: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        load_totals = self._loads(raw)
        self.totals.create(load_totals.schema)
        self.log.create(load_totals.select(CUSTOMER_FK, "alert.*").schema)
        return self._for_each_batch(raw, self._apply, pace)

    def _apply(self, raw: DataFrame, batch_id: int) -> None:
        affected = filter_matching_rows(
            self.totals.before(batch_id), raw, [CUSTOMER_FK]
        )
        self.totals.revise(
            batch_id,
            affected,
            lambda stored: self._accumulate(stored, self._loads(raw), batch_id),
        )
        alerts = self.totals.written_by(batch_id).select(CUSTOMER_FK, "alert.*")
        self.log.upsert(batch_id, alerts.where(col("raised_by") == batch_id))

    def _loads(self, raw: DataFrame) -> DataFrame:
        alert_schema = "struct<reached_at: timestamp, total_amount: double, row_count: bigint, raised_by: bigint>"
        return (
            raw.where(all_not_null(CUSTOMER_FK))
            .distinct()
            .groupBy(CUSTOMER_FK, LOAD_TIME)
            .agg(sum_or_zero("amount").alias("amount"), count("*").alias("rows"))
            .withColumn("alert", lit(None).cast(alert_schema))
        )

    def _accumulate(
        self, stored: DataFrame, load_totals: DataFrame, batch_id: int
    ) -> DataFrame:
        """Update running totals and alerts. The window needs only the stored total and one row per new load."""
        running_window = Window.partitionBy(CUSTOMER_FK).orderBy(LOAD_TIME)
        running_total = to_cents(F.sum("amount").over(running_window))
        new_alert = struct(
            col(LOAD_TIME).alias("reached_at"),
            running_total.alias("total_amount"),
            F.sum("rows").over(running_window).alias("row_count"),
            lit(batch_id).cast("bigint").alias("raised_by"),
        )
        return (
            stored.unionByName(load_totals)
            .withColumn(
                "alert",
                coalesce(
                    "alert",
                    when(running_total > self.rules.high_value_total, new_alert),
                ),
            )
            .groupBy(CUSTOMER_FK)
            .agg(
                F.max(LOAD_TIME).alias(LOAD_TIME),
                F.sum("amount").alias("amount"),
                F.sum("rows").alias("rows"),
                F.min("alert").alias("alert"),
            )
        )


@dataclass(frozen=True)
class PendingSettlements(MergedTable):
    """Gold table that tracks the settlement outcome of each pending transaction.

    The outcome is "completed" or "failed" if that status is loaded within `hours` of the first pending row.
    Otherwise it is "waiting", then "overdue" once a load arrives after the deadline. Loads must arrive in order.

    A load may span several batches, so a settlement can arrive just before its pending row. Settlements
    from the latest load are therefore retained, with a null `pending_at`, until the next load begins.
    """

    hours: int = 168

    needs_loads_in_order = True

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(
            self.warehouse.table("gold", "pending_settlements"), ["transaction_id"]
        )

    def read(self) -> DataFrame:
        return super().read().where(all_not_null("pending_at"))

    def start(
        self, raw: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        schema_ddl = "transaction_id string, pending_at timestamp, outcome string, settled_at timestamp"
        self.log.create(StructType.fromDDL(schema_ddl))
        return self._for_each_batch(raw, self._apply, pace)

    def _apply(self, raw: DataFrame, batch_id: int) -> None:
        latest_load_micros = raw.agg(unix_micros(F.max(LOAD_TIME))).first()[0]
        if latest_load_micros is None:
            return
        events = raw.where(
            "transaction_id IS NOT NULL AND status IN ('pending', 'completed', 'failed')"
        ).selectExpr(
            "transaction_id",
            f"IF(status = 'pending', {LOAD_TIME}, NULL) AS pending_at",
            "status AS outcome",
            f"IF(status = 'pending', NULL, {LOAD_TIME}) AS settled_at",
        )
        entries = self.log.before(batch_id)
        affected_ids = (
            self._perhaps_open(entries)
            .select("transaction_id")
            .union(events.select("transaction_id"))
        )
        self.log.revise(
            batch_id,
            filter_matching_rows(entries, affected_ids, self.log.keys),
            lambda stored: self._settle(
                stored, events, now=f"timestamp_micros({latest_load_micros})"
            ),
        )

    def _perhaps_open(self, entries: DataFrame) -> DataFrame:
        """Return unresolved log entries, excluding those old enough that an earlier batch must have resolved them."""
        entry_time = coalesce("pending_at", "settled_at")
        cutoff = entries.select(
            F.max(entry_time) - expr(f"INTERVAL {self.hours} HOURS")
        ).scalar()
        return entries.where(
            expr("outcome = 'waiting' OR pending_at IS NULL") & (entry_time >= cutoff)
        )

    def _settle(self, stored: DataFrame, events: DataFrame, now: str) -> DataFrame:
        deadline = f"pending_at + INTERVAL {self.hours} HOURS"
        is_eligible = f"coalesce(one.settled_at BETWEEN pending_at AND {deadline}, one.settled_at = {now})"
        # Each ID collects at most two settlements per load. Take the earliest; on a tie, "completed" precedes "failed".
        return (
            stored.unionByName(events)
            .groupBy("transaction_id")
            .agg(
                F.min("pending_at").alias("pending_at"),
                expr(
                    "collect_set(struct(settled_at, outcome)) FILTER (WHERE settled_at IS NOT NULL) AS seen"
                ),
            )
            .withColumn(
                "settlement", expr(f"array_min(filter(seen, one -> {is_eligible}))")
            )
            .where("pending_at IS NOT NULL OR settlement IS NOT NULL")
            .selectExpr(
                "transaction_id",
                "pending_at",
                f"coalesce(settlement.outcome, IF({now} > {deadline}, 'overdue', 'waiting')) AS outcome",
                "settlement.settled_at",
            )
        )

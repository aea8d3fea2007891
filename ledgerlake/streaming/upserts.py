"""Streaming upserts that maintain the latest row per key, and tables derived from those changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.feeds import BRANCH_FK, LOAD_TIME, TRANSACTIONS
from ledgerlake.plans import history
from ledgerlake.plans.current import TRANSACTION_VERSIONING, VersioningSpec
from ledgerlake.sources.folders import materialized
from ledgerlake.sources.merging import BATCH_ID_COLUMN, ChangeLog, filter_matching_rows
from ledgerlake.sources.warehouse import Table
from ledgerlake.streaming.runner import AVAILABLE_NOW, MergedTable, TriggerConfig

_DAY_KEYS = (BRANCH_FK, "transaction_date")
# Amounts are summed in separate bands, each spanning this many orders of magnitude. Band 0 covers 0.001 to 1e11.
_BAND_DIGITS = 14
_BAND_UNIT = f"pow(10, {_BAND_DIGITS} * band)"


@dataclass(frozen=True)
class CurrentRows(MergedTable):
    """Silver table with the latest record for each key of a feed.

    Raw values are stored alongside the cleaned ones to break ties in later merges.
    """

    versioning: VersioningSpec
    name: str | None = None

    @property
    def log(self) -> ChangeLog:
        view = self.warehouse.table(
            "silver", self.name or f"current_{self.versioning.feed.name}"
        )
        return ChangeLog(
            view, [self.versioning.feed.key], list(self._delivered_names.values())
        )

    def start(
        self, raw: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        self.create(raw)
        return self._for_each_batch(raw, self.merge, pace)

    def create(self, raw: DataFrame) -> None:
        self.log.create(self._as_stored(raw).schema)

    def merge(self, raw: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the latest record for each key in `raw`, ignoring stale and duplicate rows."""
        batch_id = self.log.next_batch() if batch_id is None else batch_id
        stored = self._as_delivered(self.log.before(batch_id))
        if not self.versioning.version_time:
            # Only stored rows from the same or a later load can take precedence, so in-order loads read none.
            stored = stored.where(
                col(LOAD_TIME) >= raw.select(F.min(LOAD_TIME)).scalar()
            )
        matched = filter_matching_rows(stored, raw, self.log.keys).withColumn(
            "is_new", lit(False)
        )
        latest = self.versioning.winners(
            matched.unionByName(raw.withColumn("is_new", lit(True))), then=["is_new"]
        )
        self.log.upsert(
            batch_id, self._as_stored(latest.where("is_new").drop("is_new"))
        )

    def _as_delivered(self, stored: DataFrame) -> DataFrame:
        """Reconstruct the original raw rows from stored rows."""
        columns = self.versioning.feed.bronze_schema.fieldNames()
        return stored.selectExpr(
            *[
                f"`{self._delivered_names.get(name, name)}` AS `{name}`"
                for name in columns
            ]
        )

    def _as_stored(self, raw: DataFrame) -> DataFrame:
        with_originals = raw.selectExpr(
            "*",
            *[f"`{name}` AS {alias}" for name, alias in self._delivered_names.items()],
        )
        return self.versioning.clean(with_originals)

    @property
    def _delivered_names(self) -> dict[str, str]:
        return {name: f"delivered_{name}" for name in self.versioning.altered}


@dataclass(frozen=True)
class CustomerHistory(MergedTable):
    """Silver table with the SCD Type 2 history of each customer.

    Each batch is added to a table of all updates, from which the affected customers' versions are rebuilt.
    No-op updates must be retained there, because they can become real changes when a late-arriving update
    is inserted before them.
    """

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(
            self.warehouse.table("silver", "customer_history"),
            ["customer_id", "version_no"],
        )

    @property
    def updates(self) -> Table:
        return self.warehouse.table("silver", "customer_updates", BATCH_ID_COLUMN)

    def start(
        self, raw_customers: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        if not self.log.view.exists():
            self.log.create(
                history.build_scd2_versions(
                    self.warehouse.spark.range(0).to(raw_customers.schema)
                ).schema
            )
        return self._for_each_batch(raw_customers, self._apply, pace)

    def _apply(self, raw_customers: DataFrame, batch_id: int) -> None:
        all_updates = self.updates.write(
            raw_customers.withColumn(BATCH_ID_COLUMN, lit(batch_id))
        ).read()
        with materialized(
            history.deduplicate_updates(
                filter_matching_rows(all_updates, raw_customers, ["customer_id"])
            )
        ) as updates:
            affected = filter_matching_rows(
                self.log.before(batch_id), updates, ["customer_id"]
            )
            self.log.revise(
                batch_id, affected, lambda _: history.build_scd2_versions(updates)
            )


@dataclass(frozen=True)
class BranchDailyTotals(MergedTable):
    """Gold table of daily counts and amounts per branch, based on the current version of each transaction.

    Each batch adds the new current versions and retracts the superseded ones. Totals are stored as one decimal
    partial sum per magnitude band, so any finite amount fits and retractions leave no rounding error. The job
    tracks the versions it has counted in its own state table.
    """

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(
            self.warehouse.table("gold", "branch_daily_totals"), _DAY_KEYS, ["parts"]
        )

    @property
    def counted(self) -> CurrentRows:
        return CurrentRows(
            self.warehouse,
            self.checkpoints,
            VersioningSpec(TRANSACTIONS),
            "totalled_transactions",
        )

    @property
    def logs(self) -> list[ChangeLog]:
        return [self.log, self.counted.log]

    def start(
        self, raw_transactions: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        self.counted.create(raw_transactions)
        self.log.create(
            _compute_daily_totals(_to_signed_deltas(raw_transactions, 1)).schema
        )
        return self._for_each_batch(raw_transactions, self._apply, pace)

    def _apply(self, raw: DataFrame, batch_id: int) -> None:
        self.counted.merge(raw, batch_id)
        version_log = self.counted.log
        added = version_log.written_by(batch_id)
        superseded = version_log.latest(
            filter_matching_rows(version_log.before(batch_id), added, version_log.keys)
        )
        with materialized(
            _sum_deltas_by_band(
                _to_signed_deltas(added, 1).unionByName(
                    _to_signed_deltas(superseded, -1)
                )
            )
        ) as deltas:
            self.log.revise(
                batch_id,
                filter_matching_rows(self.log.before(batch_id), deltas, _DAY_KEYS),
                lambda stored: _compute_daily_totals(
                    stored.select(*_DAY_KEYS, inline("parts")).unionByName(deltas)
                ),
            )


def _to_signed_deltas(raw: DataFrame, sign: int) -> DataFrame:
    band = f"coalesce(int(floor((log10(abs(amount)) + 3) / {_BAND_DIGITS})), 0)"
    return (
        TRANSACTION_VERSIONING.clean(raw)
        .withColumn("band", expr(band))
        .selectExpr(
            BRANCH_FK,
            "date(timestamp) AS transaction_date",
            "band",
            f"{sign} AS transactions",
            f"IF(amount IS NULL, 0, {sign}) AS amounts",
            f"CAST({sign} * amount / {_BAND_UNIT} AS DECIMAL(38, 15)) AS units",
        )
    )


def _sum_deltas_by_band(deltas: DataFrame) -> DataFrame:
    measures = [
        F.sum(measure).alias(measure)
        for measure in ("transactions", "amounts", "units")
    ]
    return deltas.groupBy(*_DAY_KEYS, "band").agg(*measures)


def _compute_daily_totals(partial_sums: DataFrame) -> DataFrame:
    return (
        _sum_deltas_by_band(partial_sums)
        .where("transactions > 0")
        .groupBy(*_DAY_KEYS)
        .agg(
            F.sum("transactions").alias("transaction_count"),
            expr(
                f"sum(double(units) * {_BAND_UNIT}) FILTER (WHERE amounts > 0) AS total_amount"
            ),
            expr(
                "sort_array(collect_list(struct(band, transactions, amounts, units))) AS parts"
            ),
        )
    )

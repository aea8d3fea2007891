"""Buffer transactions with a late-arriving customer or branch, so that joins don't drop them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlake.feeds import (
    BRANCH_FK,
    BRANCHES,
    CUSTOMER_FK,
    CUSTOMERS,
    LOAD_TIME,
    TRANSACTIONS,
)
from ledgerlake.operators.duplicates import row_digest
from ledgerlake.operators.joins import lookup_join
from ledgerlake.plans.silver import standardize_transactions
from ledgerlake.sources.folders import materialized
from ledgerlake.sources.merging import BATCH_ID_COLUMN, TOMBSTONE_COLUMN, ChangeLog
from ledgerlake.sources.warehouse import Table
from ledgerlake.streaming.runner import AVAILABLE_NOW, IncrementalTable, TriggerConfig

_FEEDS_BY_FOREIGN_KEY = {CUSTOMER_FK: CUSTOMERS, BRANCH_FK: BRANCHES}


@dataclass(frozen=True)
class ReleasedTransactions(IncrementalTable):
    """Silver table of transactions, each written once in the first batch where both its foreign keys resolve.

    Unmatched rows stay in `held` with no timeout. Batches must contain complete loads of all three feeds, in order.
    """

    needs_loads_in_order = True

    @property
    def table(self) -> Table:
        return self.warehouse.table("silver", "released_transactions", BATCH_ID_COLUMN)

    @property
    def held(self) -> ChangeLog:
        return ChangeLog(
            self.warehouse.table("silver", "held_transactions"),
            ["digest"],
            internal=["digest"],
        )

    @property
    def known_ids(self) -> Table:
        """Distinct customer and branch IDs, each with its earliest load timestamp."""
        return self.warehouse.table("silver", "known_ids", BATCH_ID_COLUMN)

    @property
    def logs(self) -> list[ChangeLog]:
        return [self.held]

    def start(
        self,
        transactions: DataFrame,
        customers: DataFrame,
        branches: DataFrame,
        pace: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        incoming = _to_silver_schema(
            _deduplicate_loads(transactions).withColumn("released_at", lit(None))
        ).drop("released_at")
        self.held.create(incoming.schema)
        self.table.create(
            incoming.drop("digest")
            .schema.add("released_at", "timestamp")
            .add(BATCH_ID_COLUMN, "long")
        )
        self.known_ids.create(
            StructType.fromDDL(
                f"reference string, id string, known_from timestamp, {BATCH_ID_COLUMN} long"
            )
        )
        for (foreign_key, feed), raw in zip(
            _FEEDS_BY_FOREIGN_KEY.items(), (customers, branches)
        ):
            ids = raw.select(
                lit(foreign_key).alias("reference"),
                col(feed.key).alias("id"),
                LOAD_TIME,
            )
            transactions = transactions.unionByName(ids, allowMissingColumns=True)
        return self._for_each_batch(transactions, self._apply, pace)

    def outcomes(self) -> DataFrame:
        """Return all released and held rows with an `outcome` of "direct", "released" or "held"."""
        outcome = expr(
            "IF(released_at IS NULL, 'held', IF(released_at > arrived_at, 'released', 'direct'))"
        )
        return (
            self.read()
            .unionByName(self.held.read(), allowMissingColumns=True)
            .withColumn("outcome", outcome)
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        ids = (
            batch.where("id IS NOT NULL")
            .groupBy("reference", "id")
            .agg(F.min(LOAD_TIME).alias("known_from"))
        )
        new_ids = ids.join(
            self.known_ids.read().where(col(BATCH_ID_COLUMN) < batch_id),
            ["reference", "id"],
            "left_anti",
        )
        known_ids = self.known_ids.write(
            new_ids.withColumn(BATCH_ID_COLUMN, lit(batch_id))
        ).read()

        # Retry a held row only in a batch where its customer or branch ID first appears.
        retry_rows = _with_known_times(
            self.held.before(batch_id),
            known_ids.where(col(BATCH_ID_COLUMN) == batch_id),
        )
        retry_rows = self.held.latest(
            retry_rows.where("size(known_from) > 0").drop("known_from")
        )
        incoming = _to_silver_schema(
            _with_release_time(
                _deduplicate_loads(batch.where("reference IS NULL")), known_ids
            )
        )
        retried = _with_release_time(retry_rows, known_ids).withColumn(
            "was_held", lit(True)
        )
        with materialized(
            retried.unionByName(incoming.withColumn("was_held", lit(False)))
        ) as rows:
            is_released = isnotnull("released_at")
            self.table.write(
                rows.where(is_released)
                .drop("digest", "was_held")
                .withColumn(BATCH_ID_COLUMN, lit(batch_id))
            )
            held_changes = rows.where(is_released == col("was_held")).drop(
                "released_at"
            )
            self.held.write(
                batch_id, held_changes.withColumnRenamed("was_held", TOMBSTONE_COLUMN)
            )


def _deduplicate_loads(raw: DataFrame) -> DataFrame:
    """Deduplicate complete loads and rename the load timestamp to `arrived_at`. Exact duplicates never span loads."""
    return raw.select(
        *TRANSACTIONS.columns, col(LOAD_TIME).alias("arrived_at")
    ).distinct()


def _to_silver_schema(transactions: DataFrame) -> DataFrame:
    """Convert raw rows to the silver schema. Only held rows get a `digest`, as it is larger than a stored row."""
    digest = when(
        isnull("released_at"),
        row_digest(transactions, [*TRANSACTIONS.columns, "arrived_at"]),
    )
    rows = transactions.select(
        *TRANSACTIONS.columns, digest.alias("digest"), "arrived_at", "released_at"
    )
    return standardize_transactions(rows.withColumn(LOAD_TIME, col("arrived_at")))


def _with_release_time(rows: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Add `released_at`, which is null while any of the row's foreign keys is unmatched."""
    released_at = f"IF(size(known_from) = {len(_FEEDS_BY_FOREIGN_KEY)}, greatest(arrived_at, array_max(known_from)), NULL)"
    return (
        _with_known_times(rows, known_ids)
        .withColumn("released_at", expr(released_at))
        .drop("known_from")
    )


def _with_known_times(rows: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Add `known_from`, an array with the first-seen timestamp of each matched foreign key."""
    time_columns = [
        f"{foreign_key}_known_from" for foreign_key in _FEEDS_BY_FOREIGN_KEY
    ]
    for foreign_key, time_column in zip(_FEEDS_BY_FOREIGN_KEY, time_columns):
        lookup = (
            known_ids.where(col("reference") == foreign_key)
            .select("id", "known_from")
            .toDF(foreign_key, time_column)
        )
        rows = lookup_join(rows, lookup, [foreign_key], "left")
    return rows.withColumn("known_from", array_compact(array(*time_columns))).drop(
        *time_columns
    )

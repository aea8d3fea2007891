"""Mutable tables stored as merge-on-read change logs.

Each batch writes only its inserts, updates and deletes to its own partition. The current row for a key is its
latest log entry. A batch reads only the partitions of earlier batches, so retrying it after a failure is
idempotent, even when it increments totals.

Each table supports only one merge job at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import StructType

from ledgerlake.operators.duplicates import first_per_key
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.folders import materialized
from ledgerlake.sources.warehouse import Table

BATCH_ID_COLUMN = "batch_id"
TOMBSTONE_COLUMN = "is_removed"


def filter_matching_rows(
    df: DataFrame, changes: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows that match `changes` on `join_keys`, using a null-safe semi join."""
    return lookup_join(
        df,
        changes.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
        match_nulls=True,
    )


@dataclass(frozen=True)
class ChangeLog:
    """A change log table `<name>_changes` and a view `<name>` that exposes the latest row per key.

    The view excludes the `internal` columns, which only the merge job needs.
    """

    view: Table
    keys: Sequence[str]
    internal: Sequence[str] = ()

    @property
    def table(self) -> Table:
        return replace(
            self.view, name=f"{self.view.name}_changes", partition_by=BATCH_ID_COLUMN
        )

    def create(self, schema: StructType) -> None:
        if self.view.exists():
            return
        self.table.create(
            StructType(list(schema))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(BATCH_ID_COLUMN, "long")
        )
        view_columns = ", ".join(
            f"`{name}`" for name in schema.names if name not in self.internal
        )
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {BATCH_ID_COLUMN} DESC)"
        self.view.spark.sql(f"""
            CREATE VIEW {self.view.identifier} AS SELECT {view_columns}
            FROM (SELECT *, {row_number_expr} AS _place FROM {self.table.identifier}) WHERE _place = 1 AND NOT {TOMBSTONE_COLUMN}
        """)

    def read(self) -> DataFrame:
        return self.latest(self.table.read()).drop(*self.internal)

    def before(self, batch_id: int) -> DataFrame:
        """Return the log entries of all earlier batches. Filter them to the relevant keys, then call `latest`."""
        return self.table.read().where(col(BATCH_ID_COLUMN) < batch_id)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return (
            self.table.read()
            .where((col(BATCH_ID_COLUMN) == batch_id) & ~col(TOMBSTONE_COLUMN))
            .drop(BATCH_ID_COLUMN, TOMBSTONE_COLUMN)
        )

    def latest(self, entries: DataFrame) -> DataFrame:
        """Return the latest row per key in `entries`, excluding deleted keys."""
        return self._standing(entries).drop(BATCH_ID_COLUMN, TOMBSTONE_COLUMN)

    def next_batch(self) -> int:
        """Return the next batch ID for a non-streaming write."""
        return max(self._batches(), default=-1) + 1

    def write(self, batch_id: int, entries: DataFrame) -> None:
        """Write all log entries for a batch. They must include the `is_removed` tombstone column."""
        self.table.write(entries.withColumn(BATCH_ID_COLUMN, lit(batch_id)))
        # A stream writes through its own session, so the warehouse session needs a refresh to see the changes.
        self.view.spark.catalog.refreshTable(self.table.identifier)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same keys."""
        self.write(batch_id, df.withColumn(TOMBSTONE_COLUMN, lit(False)))

    def revise(
        self,
        batch_id: int,
        entries: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `transform` to the current rows in `entries` and write only the inserts, updates and deletes."""
        with materialized(self.latest(entries)) as current_df:
            old_df, new_df = (
                df.select(
                    struct(*self.keys).alias("key"),
                    struct(*current_df.columns).alias(name),
                )
                for name, df in (("old", current_df), ("new", transform(current_df)))
            )
            diff_df = old_df.join(new_df, "key", "full").where(
                "old IS DISTINCT FROM new"
            )
            changes = diff_df.selectExpr(
                "coalesce(new, old) AS row", f"new IS NULL AS {TOMBSTONE_COLUMN}"
            )
            self.write(batch_id, changes.select("row.*", TOMBSTONE_COLUMN))

    def compact(self) -> None:
        """Rewrite the table to discard superseded entries. Run this periodically while the merge job is idle.

        The latest batch may still be retried, so older batches are compacted into the one before it. Their
        partitions are then truncated oldest first, so readers see the same rows even if compaction fails partway.
        """
        target_batch_id = self.next_batch() - 2
        older_batch_ids = sorted(
            batch_id
            for (batch_id,) in self.before(target_batch_id)
            .select(BATCH_ID_COLUMN)
            .distinct()
            .collect()
        )
        if older_batch_ids:
            live_entries = self._standing(self.before(target_batch_id + 1)).where(
                col(BATCH_ID_COLUMN) < target_batch_id
            )
            self.table.write(
                live_entries.withColumn(BATCH_ID_COLUMN, lit(target_batch_id)), "append"
            )
        for batch_id in older_batch_ids:
            self.table.empty_partition(batch_id)

    def _standing(self, entries: DataFrame) -> DataFrame:
        return first_per_key(entries, self.keys, [desc(BATCH_ID_COLUMN)]).where(
            ~col(TOMBSTONE_COLUMN)
        )

    def _batches(self) -> list[int]:
        partitions = self.view.spark.sql(
            f"SHOW PARTITIONS {self.table.identifier}"
        ).collect()
        return [int(name.removeprefix(f"{BATCH_ID_COLUMN}=")) for (name,) in partitions]

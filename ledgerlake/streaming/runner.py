"""Start and await streaming queries that write to tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlake.sources.folders import appearing_whole, move_folder, list_folder
from ledgerlake.sources.merging import ChangeLog
from ledgerlake.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, e.g. "1 minute". If unset, process the backlog and stop.
        batch_bytes: Maximum input bytes per batch, which limits the work redone after a failure.
    """

    interval: str | None = None
    batch_bytes: int = 1 << 40

    @property
    def read_options(self) -> dict[str, str]:
        return {"maxBytesPerTrigger": str(self.batch_bytes)}

    @property
    def trigger(self) -> dict[str, object]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = TriggerConfig()


def _build_stream_writer(
    rows: DataFrame, table: Table, checkpoints: str, pace: TriggerConfig
) -> DataStreamWriter:
    return (
        rows.writeStream.queryName(table.identifier.replace("`", ""))
        .option("checkpointLocation", f"{checkpoints}/{table.name}/progress")
        .trigger(**pace.trigger)
    )


def append_to(
    table: Table, rows: DataFrame, checkpoints: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append a stream to a table in any layer with exactly-once semantics."""
    table.create(rows.schema)
    return _build_stream_writer(rows, table, checkpoints, pace).toTable(
        table.identifier, table.warehouse.file_format, "append"
    )


def append_to_rewritten(
    table: Table, rows: DataFrame, checkpoints: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Resume `append_to` after a table overwrite, which invalidates Spark's file sink metadata log.

    Each batch is staged in a hidden subfolder, and its files are then moved into the table folder.
    """
    spark, table_dir = table.spark, table.folder

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        staging_dir = f"{table_dir}/_batches/{batch_id}"
        if str(batch_id) not in list_folder(spark, f"{table_dir}/_batches"):
            with appearing_whole(spark, staging_dir) as temp_dir:
                batch.write.save(temp_dir, table.warehouse.file_format, "append")
        for name in list_folder(spark, staging_dir):
            if name.startswith("part-"):
                move_folder(spark, f"{staging_dir}/{name}", f"{table_dir}/{name}")

    return (
        _build_stream_writer(rows, table, checkpoints, pace)
        .foreachBatch(publish_batch)
        .start()
    )


@dataclass(frozen=True)
class IncrementalTable(ABC):
    """Base class for tables updated incrementally from a bronze stream, one micro-batch at a time."""

    warehouse: Warehouse
    checkpoints: str

    # A batch size limit can split a load across batches and read files from different loads out of order.
    needs_loads_in_order: ClassVar[bool] = False

    @property
    @abstractmethod
    def table(self) -> Table: ...

    @property
    def logs(self) -> list[ChangeLog]:
        """The job's change logs, which grow with every update."""
        return []

    @abstractmethod
    def start(
        self, *raw: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Create the table if it does not exist, and resume the job's streams from the checkpoint."""

    def follow(
        self, *bronze_tables: Table, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Call `start` with the given bronze tables as streaming sources."""
        options = {} if self.needs_loads_in_order else pace.read_options
        return self.start(
            *[table.read_stream(**options) for table in bronze_tables], pace=pace
        )

    def compact(self) -> None:
        for log in self.logs:
            log.compact()

    def read(self) -> DataFrame:
        """Return the stored rows without the internal partition column."""
        rows = self.table.read()
        return rows.drop(self.table.partition_by) if self.table.partition_by else rows

    def _for_each_batch(
        self,
        rows: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        pace: TriggerConfig,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID. The last batch is replayed after a failure."""
        return (
            _build_stream_writer(rows, self.table, self.checkpoints, pace)
            .outputMode(output_mode)
            .foreachBatch(process_batch)
            .start()
        )


@dataclass(frozen=True)
class MergedTable(IncrementalTable):
    """An incremental table whose rows can be updated through a change log."""

    @property
    @abstractmethod
    def log(self) -> ChangeLog: ...

    @property
    def table(self) -> Table:
        return self.log.table

    @property
    def logs(self) -> list[ChangeLog]:
        return [self.log]

    def read(self) -> DataFrame:
        return self.log.read()


@contextmanager
def running(*starts: Callable[[], StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Run streaming queries concurrently and stop them all when the block exits, even on error."""
    with ExitStack() as stack:
        queries = []
        for start_query in starts:
            queries.append(start_query())
            stack.callback(queries[-1].stop)
        yield queries


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, raising the first failure from any of them."""
    active_queries = list(queries)
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]


def process_all_available(*queries: StreamingQuery) -> None:
    """Block until the running queries have processed all available input. Pass upstream queries first."""
    for query in queries:
        # The first call can return on a poll that started before the last file arrived; the second cannot.
        query.processAllAvailable()
        query.processAllAvailable()

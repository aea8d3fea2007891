"""Bronze table setup and CSV ingestion. Every source row is stored as delivered, with a load timestamp."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.feeds import BRANCHES, FEEDS, STREAMED_FEEDS, Feed
from ledgerlake.functions.times import as_utc
from ledgerlake.operators.cleaning import add_load_timestamp
from ledgerlake.sources.landing import read_feed, stream_feed
from ledgerlake.sources.repairs import RepairLog
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_to,
    append_to_rewritten,
    await_termination,
    running,
)


def table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table("bronze", f"bronze_{feed.name}")


def create_tables(warehouse: Warehouse) -> None:
    """Create the layer schemas and typed bronze tables if they do not exist."""
    warehouse.create_layers()
    for feed in FEEDS:
        table(warehouse, feed).create(feed.bronze_schema)


def start_feed(
    warehouse: Warehouse,
    feed: Feed,
    landing: str,
    checkpoints: str,
    clock: datetime | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    archive: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each new file exactly once. `clock` defaults to each micro-batch's timestamp."""
    append_fn = (
        append_to_rewritten
        if RepairLog(warehouse.spark, checkpoints, feed).finished()
        else append_to
    )
    raw_df = stream_feed(warehouse.spark, landing, feed, archive, **pace.read_options)
    return append_fn(
        table(warehouse, feed), add_load_timestamp(raw_df, clock), checkpoints, pace
    )


def load_branches(
    warehouse: Warehouse,
    landing: str,
    clock: datetime | None = None,
    mode: str = "append",
    repaired_files: DataFrame | None = None,
) -> Table:
    """Load all branch files, including previously loaded ones. Columns in `repaired_files` are mapped by name."""
    raw_df = read_feed(warehouse.spark, landing, BRANCHES, repaired_files)
    return table(warehouse, BRANCHES).write(add_load_timestamp(raw_df, clock), mode)


def load(
    warehouse: Warehouse,
    landing: str,
    checkpoints: str,
    clock: datetime | None = None,
    branch_mode: str = "append",
    archive: str | None = None,
) -> None:
    """Load the backlog of all three feeds with a single load timestamp, then stop.

    If `archive` is set, each batch's customer and transaction files are moved there when the next batch starts.
    """
    clock = as_utc(clock)
    repaired_files = RepairLog(warehouse.spark, checkpoints, BRANCHES).files()
    start_stream = partial(
        start_feed,
        landing=landing,
        checkpoints=checkpoints,
        clock=clock,
        archive=archive,
    )
    with running(
        *[partial(start_stream, warehouse, feed) for feed in STREAMED_FEEDS]
    ) as streams:
        load_branches(warehouse, landing, clock, branch_mode, repaired_files)
        await_termination(*streams)

"""Backfill a streaming job by replaying stored rows in load order."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.feeds import LOAD_TIME
from ledgerlake.session import run_concurrently
from ledgerlake.sources.folders import (
    SCRATCH_WRITE_OPTIONS,
    move_folder,
    create_scratch_folder,
)
from ledgerlake.streaming.runner import await_termination

DEFAULT_NUM_BATCHES = 3


def replay(
    raw: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Run a job once per batch, resuming from its checkpoint each time as scheduled runs would."""
    for stream in replay_batches(raw, num_batches):
        await_termination(start_query(stream))


def replay_batches(
    raw: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Publish raw rows to a file stream in batches of complete loads, yielding the stream after each batch."""
    return (stream for (stream,) in replay_aligned_batches([raw], num_batches))


def replay_aligned_batches(
    feeds: Sequence[DataFrame], num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[list[DataFrame]]:
    """Replay several feeds like `replay_batches`, splitting them all at the first feed's load time boundaries."""
    spark = feeds[0].sparkSession
    range_filters = _split_load_time_ranges(feeds[0], num_batches)
    staging_dir = create_scratch_folder(spark)
    input_dirs = [create_scratch_folder(spark) for _ in feeds]
    writes = [
        partial(
            raw.where(range_filter).write.options(**SCRATCH_WRITE_OPTIONS).parquet,
            f"{staging_dir}/{feed_idx}-{batch_idx}",
        )
        for feed_idx, raw in enumerate(feeds)
        for batch_idx, range_filter in enumerate(range_filters)
    ]
    run_concurrently(spark, *writes)
    for batch_idx in range(len(range_filters)):
        for feed_idx, input_dir in enumerate(input_dirs):
            move_folder(
                spark,
                f"{staging_dir}/{feed_idx}-{batch_idx}",
                f"{input_dir}/{batch_idx}",
            )
        yield [
            spark.readStream.schema(raw.schema).parquet(
                input_dir, recursiveFileLookup=True
            )
            for raw, input_dir in zip(feeds, input_dirs)
        ]


def _split_load_time_ranges(raw: DataFrame, num_batches: int) -> list[Column]:
    """Return filters for up to `num_batches` consecutive load time ranges with roughly equal row counts."""
    load_time = unix_micros(LOAD_TIME)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        sorted(
            set(raw.agg(percentile_approx(load_time, quantiles, 100)).first()[0] or [])
        )
        if quantiles
        else []
    )
    if not bounds:
        return [lit(True)]
    return [
        load_time <= bounds[0],
        *[(load_time > low) & (load_time <= high) for low, high in pairwise(bounds)],
        load_time > bounds[-1],
    ]

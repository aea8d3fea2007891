"""Partition a corpus into contiguous shards, minimising the largest shard and co-locating duplicate texts.

Groups of identical texts are ordered by their minimum id, and each group's start offset is a candidate shard
boundary. A binary search finds the smallest capacity at which greedy packing fits in the requested shards.

The search doesn't collect every offset to the driver. It uses range summaries and relaxes the problem by
allowing a boundary anywhere inside a range. When a solution depends on that relaxation, Spark refines the
affected ranges. A solution that is optimal under the relaxation and uses only known offsets is the exact optimum.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    explode,
    expr,
    lit,
    octet_length,
    sha2,
    unhex,
)

from ledgerlake.llm.ordering import with_exclusive_prefix_sums
from ledgerlake.llm.runtime import ScratchTables, nested_literal, select_texts
from ledgerlake.operators.joins import lookup_join
from ledgerlake.session import configure_session

ROW_OVERHEAD = 16


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    row_overhead: int = ROW_OVERHEAD,
    resolution: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard` and `slot` (consecutive from 0 per shard) for each input row.

    A row's size is its text length in UTF-8 bytes plus `row_overhead`. Null and empty texts form one group, null
    ids sort first, and duplicate rows each get a slot. Among the boundaries that minimise the largest shard, those
    closest to an even split are chosen. A shard is empty only if earlier shards already hold every group.

    `resolution` is the number of buckets per offset range in each refinement pass. It doesn't affect the result.
    """
    if num_shards < 1 or row_overhead < 1 or resolution < 2:
        raise ValueError(
            "There must be a shard, a positive overhead per row, and a resolution of two at least"
        )
    configure_session(docs.sparkSession)
    doc_sizes = select_texts(docs).select(
        "doc_id",
        (octet_length("text").cast("long") + row_overhead).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    with ScratchTables() as scratch:
        doc_sizes = scratch.store(doc_sizes)
        groups = doc_sizes.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.sum("size").alias("bytes")
        )
        groups = scratch.store(groups)
        group_offsets = with_exclusive_prefix_sums(
            groups, ["first_id", "digest"], {"start": col("bytes")}
        )
        members = scratch.store(
            lookup_join(doc_sizes, groups.drop("bytes"), ["digest"])
        )
        rows = with_exclusive_prefix_sums(
            members,
            ["first_id", "digest", "doc_id"],
            {"start": col("size"), "rank": lit(1)},
        )

    boundaries = nested_literal(
        _find_minimax_boundaries(group_offsets, num_shards, resolution), "array<long>"
    )
    rows = rows.withColumn(
        "shard", F.size(F.filter(boundaries, lambda boundary: boundary <= col("start")))
    )
    first_ranks = rows.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    assigned = rows.join(broadcast(first_ranks), "shard")
    return assigned.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "rank - first_rank AS slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write documents to a new directory, partitioned by shard and sorted by slot in each file. Ids must be unique."""
    shard_slots = assignment.select("doc_id", "shard", "slot")
    assigned = lookup_join(
        docs.drop("shard", "slot"), shard_slots, ["doc_id"], match_nulls=True
    )
    sorted_docs = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(output_dir, partitionBy="shard")


class _OffsetRange(NamedTuple):
    """Summary of consecutive group start offsets: the first, the last and their count."""

    first: int
    last: int
    starts: int


class _OffsetIndex:
    """Looks up the group offsets nearest a position, recording ranges where an offset had to be assumed."""

    def __init__(self, ranges: list[_OffsetRange]) -> None:
        self._stretches = ranges
        self.total = ranges[-1].last
        self.assumed: set[int] = set()

    def at_or_before(self, position: int) -> int:
        index = (
            bisect_right(
                self._stretches, position, key=lambda offset_range: offset_range.first
            )
            - 1
        )
        first, last, _ = self._stretches[index]
        return (
            last
            if position >= last
            else position if self._assume(index, position) else first
        )

    def at_or_after(self, position: int) -> int:
        position = min(position, self.total)
        index = bisect_left(
            self._stretches, position, key=lambda offset_range: offset_range.last
        )
        first, last, _ = self._stretches[index]
        return (
            first
            if position <= first
            else position if self._assume(index, position) else last
        )

    def _assume(self, index: int, position: int) -> bool:
        first, last, num_offsets = self._stretches[index]
        if is_unresolved := num_offsets > 2 and first < position < last:
            self.assumed.add(index)
        return is_unresolved


def _find_minimax_boundaries(
    groups: DataFrame, num_shards: int, resolution: int
) -> list[int]:
    """Return the start offset of each shard after the first, minimising the largest shard."""
    total_bytes = groups.agg(F.sum("bytes")).first()[0] or 0
    ranges = [
        *_summarize_offsets(groups, [(0, total_bytes)], resolution),
        _OffsetRange(total_bytes, total_bytes, 1),
    ]
    while True:
        capacity = bisect_left(
            range(total_bytes),
            True,
            key=lambda size: _is_capacity_feasible(
                _OffsetIndex(ranges), num_shards, size
            ),
        )
        offsets = _OffsetIndex(ranges)
        boundaries = _find_balanced_boundaries(offsets, num_shards, capacity)
        if not offsets.assumed:
            return boundaries
        # Refine adjacent ranges too: refinement shifts later boundaries slightly, often into a neighbouring range.
        nearby = {index + step for index in offsets.assumed for step in (-1, 0, 1)}
        coarse = {
            offset_range
            for index, offset_range in enumerate(ranges)
            if index in nearby and offset_range.starts > 2
        }
        refined = _summarize_offsets(
            groups, [offset_range[:2] for offset_range in coarse], resolution
        )
        ranges = sorted({*ranges} - coarse | {*refined})


def _summarize_offsets(
    groups: DataFrame, spans: list[tuple[int, int]], resolution: int
) -> list[_OffsetRange]:
    """Summarise the group offsets in each `(first, last)` span as at most `resolution` ranges."""
    matching_spans = F.filter(
        nested_literal(spans, "array<array<long>>"),
        lambda span: col("start").between(span[0], span[1]),
    )
    span_offsets = groups.select("start", explode(matching_spans).alias("span"))
    bucket = expr(f"(start - span[0]) DIV ((span[1] - span[0]) DIV {resolution} + 1)")
    bucket_stats = span_offsets.groupBy(col("span")[0], bucket).agg(
        F.min("start"), F.max("start"), count("*")
    )
    return sorted(_OffsetRange(*row[2:]) for row in bucket_stats.collect())


def _is_capacity_feasible(
    offsets: _OffsetIndex, num_shards: int, capacity: int
) -> bool:
    """Return whether greedy packing fits all groups into `num_shards` shards of the given capacity."""
    end_offset = 0
    for _ in range(num_shards):
        end_offset = offsets.at_or_before(end_offset + capacity)
    return end_offset == offsets.total


def _find_balanced_boundaries(
    offsets: _OffsetIndex, num_shards: int, capacity: int
) -> list[int]:
    """Choose each boundary as close to an even split of the remaining bytes as a feasible `capacity` allows."""
    # Greedy packing from the end gives the earliest offset at which the last n shards can start.
    earliest_starts = [offsets.total]
    for _ in range(num_shards - 1):
        earliest_starts.append(offsets.at_or_after(earliest_starts[-1] - capacity))
    boundaries = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        target = boundaries[-1] + max(
            1, (offsets.total - boundaries[-1]) // (remaining_shards + 1)
        )
        before = offsets.at_or_before(target)
        after = offsets.at_or_after(target)
        nearest = (
            before
            if before > boundaries[-1] and target - before <= after - target
            else after
        )
        boundaries.append(
            min(
                max(nearest, earliest_starts[remaining_shards]),
                offsets.at_or_before(boundaries[-1] + capacity),
            )
        )
    return boundaries[1:]

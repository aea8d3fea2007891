"""Remove substrings that also occur in an earlier document, using a suffix array (Lee et al., 2022).

Only suffixes that share their first `length` bytes, their *window*, need to be co-located. The suffix array is
therefore partitioned by *anchor* (a minimizer): the smallest hash among the window's substrings of about half its
length. Consecutive windows usually share an anchor and are shuffled together as one *segment* of text.

1. Each block of documents emits its anchors. Those found in only one document can't be part of a repeat.
2. The segments of the remaining anchors are shuffled by anchor. Each partition sorts its suffixes with the
   difference-cover algorithm and compares the windows of adjacent suffixes.
3. Windows that also occur in an earlier document are sent back to their blocks, which remove them.

To limit skew, a block emits each distinct segment once. Copies in later documents are always repeats, while
copies in the same document (local duplicates, or "echoes" in message kinds) inherit the first occurrence's
result. Windows with a hot anchor are partitioned by their own hash instead. Hashes only determine partitioning;
every removal is based on an exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from ledgerlake.llm import arrays
from ledgerlake.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_offsets,
    list_array,
    concat_ranges,
    run_offsets,
    run_start_mask,
    sums,
)
from ledgerlake.llm.parcels import (
    MESSAGE_SCHEMA,
    Message,
    MessageRouter,
    concat_payloads,
    messages_to_table,
    relay_messages,
)
from ledgerlake.llm.runtime import (
    ScratchTables,
    prepare_session,
    materialize_to_scratch,
    select_texts,
)
from ledgerlake.llm.suffix_array import suffix_array

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_SORT_BATCH_SIZE = 1 << 16
_MAX_ID = np.iinfo(np.int64).max
# Listed in resolution order: a segment's windows may themselves be local duplicates.
_LOCAL_DUPLICATE_KINDS = ("window echoes", "segment echoes")


class _Layout(NamedTuple):
    length: int
    route: MessageRouter
    anchor_bits: int
    frequent: int

    @property
    def parts(self) -> int:
        """The number of document blocks, which is also the number of suffix array partitions."""
        return self.route.destinations

    @property
    def anchor_bytes(self) -> int:
        return max(8, self.length // 16 * 8)

    @property
    def most_windows(self) -> int:
        """The number of windows that can contain one anchor occurrence, which is also the maximum per segment."""
        return self.length - self.anchor_bytes + 1


class _Segments(NamedTuple):
    """Runs of consecutive windows in a block, each with its anchor, start offset and window count."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def where(self, mask: np.ndarray) -> _Segments:
        return _Segments(*(column[mask] for column in self))


def remove_repeated_spans(
    docs: DataFrame, length: int = 50, block_bytes: int = 8 << 20, frequent: int = 4096
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, substrings never cross documents, and all matching uses the original input.
    Every row gets a result. Rows with the same id aren't deduplicated against each other, and null ids sort last.

    Args:
        docs: The input documents.
        length: Minimum repeat length in bytes. Must be at least 8.
        block_bytes: Average bytes of text per task. Doesn't affect the result.
        frequent: Anchor count above which windows are repartitioned to avoid skew. Doesn't affect the result.

    Returns:
        `doc_id`, `n_bytes`, the maximal `removed` spans as `(start, end)` byte offsets, and the `kept` bytes,
        which may begin or end in the middle of a character.
    """
    if length < 8:
        raise ValueError("A repeat must be 8 bytes long at least")
    spark = prepare_session(docs.sparkSession)
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    num_partitions = max(
        -(-total_bytes // block_bytes),
        min(
            spark.sparkContext.defaultParallelism, 1 + total_bytes // arrays.BLOCK_BYTES
        ),
    )
    router = MessageRouter(num_partitions)
    layout = _Layout(length, router, min(total_bytes.bit_length() + 2, 63), frequent)
    keyed_docs = texts.withColumn(
        "destination", pmod(xxhash64("doc_id", "text"), lit(num_partitions))
    )

    def count_anchors(block: pa.Table) -> pa.Table:
        return messages_to_table(_emit_anchor_counts(layout, _Block(block)))

    with ScratchTables() as scratch:
        anchors = router.forwarded(
            keyed_docs.groupBy("destination").applyInArrow(
                count_anchors, MESSAGE_SCHEMA
            )
        )
        shared_anchors = scratch.store(
            router.forwarded(
                relay_messages(anchors, partial(_find_shared_anchors, layout))
            )
        )
        segments = _cogroup_with_messages(
            keyed_docs,
            shared_anchors,
            lambda *args: messages_to_table(_emit_segments(layout, *args)),
            MESSAGE_SCHEMA,
        )
        repeats = materialize_to_scratch(
            router.forwarded(
                relay_messages(
                    router.forwarded(segments), partial(_find_repeats, layout)
                )
            )
        )
    return _cogroup_with_messages(
        keyed_docs, repeats, partial(_remove_block_spans, layout), _RESULT_SCHEMA
    )


class _Block:
    """One block's documents, concatenated in id order so that byte offsets are stable across passes."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = table["destination"][0].as_py()
        self.doc_ids = table["doc_id"].combine_chunks()
        self.content, self.bounds = arrays.to_byte_buffer(table["text"])

    def numbers(self, count: int) -> np.ndarray:
        """Return the block number repeated `count` times, used to route replies back to this block."""
        return np.full(count, self.number, np.int32)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(_MAX_ID).to_numpy()[self.rows_at(positions)]


def _cogroup_with_messages(
    docs: DataFrame,
    parcels: DataFrame,
    handler: Callable[[_Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    cogrouped = docs.groupBy("destination").cogroup(parcels.groupBy("destination"))
    return cogrouped.applyInArrow(
        lambda block, messages: handler(_Block(block), messages), schema
    )


def _build_segments(layout: _Layout, block: _Block) -> _Segments:
    """Group all of a block's windows into runs that share an anchor."""
    chunks = [_Segments(*[np.zeros(0, np.int64)] * 3)]
    for offset in range(0, len(block.content) - layout.length + 1, arrays.BLOCK_BYTES):
        anchors = _window_anchors(
            layout,
            block.content[offset : offset + arrays.BLOCK_BYTES + layout.length - 1],
        )
        is_start = run_start_mask(anchors)
        doc_starts = block.bounds[
            slice(*np.searchsorted(block.bounds, [offset, offset + len(anchors)]))
        ]
        is_start[doc_starts - offset] = True
        starts = np.flatnonzero(is_start)
        truncated_anchors = (anchors[starts] & ((1 << layout.anchor_bits) - 1)).view(
            np.int64
        )
        chunks.append(
            _Segments(
                truncated_anchors, offset + starts, np.diff(starts, append=len(anchors))
            )
        )
    anchors, starts, windows = map(np.concatenate, zip(*chunks))
    windows = np.clip(
        block.bounds[block.rows_at(starts) + 1] - layout.length + 1 - starts, 0, windows
    )
    return _split_segments(_Segments(anchors, starts, windows), layout.most_windows)


def _window_anchors(layout: _Layout, content: np.ndarray) -> np.ndarray:
    words64 = np.ndarray(len(content) - 7, "<u8", content, strides=(1,)) * GOLDEN_GAMMA
    words64 ^= words64 >> 32
    hashes = np.zeros(len(content) - layout.anchor_bytes + 1, np.uint64)
    for offset in range(0, layout.anchor_bytes, 8):
        hashes += words64[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    covered = 1
    while covered < layout.most_windows:
        step = min(covered, layout.most_windows - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes ^ (hashes >> 32)


def _split_segments(segments: _Segments, max_windows: int) -> _Segments:
    split_counts = -(-segments.windows // max_windows)
    anchors, starts, windows = (np.repeat(column, split_counts) for column in segments)
    offsets = concat_ranges(0, split_counts) * max_windows
    return _Segments(
        anchors, starts + offsets, np.minimum(windows - offsets, max_windows)
    )


def _emit_anchor_counts(layout: _Layout, block: _Block) -> Iterable[Message]:
    """Emit each distinct anchor in a block with its count and whether it occurs in multiple rows."""
    segments = _build_segments(layout, block)
    order = np.argsort(segments.anchors)
    anchors = segments.anchors[order]
    row_indices = block.rows_at(segments.starts)[order]
    bounds = run_offsets(anchors)
    in_multiple_rows = (
        sums(run_start_mask(row_indices) & ~run_start_mask(anchors), bounds) > 0
    )
    anchors = anchors[bounds[:-1]]
    counts = np.diff(bounds).astype(np.int32)
    columns = (
        block.numbers(len(anchors)),
        anchors // layout.parts,
        counts,
        in_multiple_rows,
    )
    return layout.route.scatter(
        "anchors", anchors % layout.parts, block.number, *columns
    )


def _find_shared_anchors(
    layout: _Layout, part: int, parcels: pa.Table
) -> Iterable[Message]:
    """Send each block its anchors that occur in more than one row, flagging the frequent ones."""
    block_ids, anchors, counts, in_multiple_rows = concat_payloads(parcels, "anchors")
    codes, _ = pd.factorize(anchors)
    is_shared = in_multiple_rows | (np.bincount(codes) > 1)[codes]
    is_frequent = (np.bincount(codes, counts) > layout.frequent)[codes[is_shared]]
    return layout.route.scatter(
        "shared",
        block_ids[is_shared],
        part,
        anchors[is_shared] * layout.parts + part,
        is_frequent,
    )


def _emit_segments(
    layout: _Layout, block: _Block, parcels: pa.Table
) -> Iterator[Message]:
    if not len(parcels):
        return
    shared_anchors, is_frequent = concat_payloads(parcels, "shared")
    segments = _build_segments(layout, block)
    segments = segments.where(pd.Index(segments.anchors).isin(shared_anchors))
    segments, _, local_messages = _deduplicate_segments(
        layout, block, segments, "segment echoes"
    )
    yield from local_messages

    has_hot_anchor = np.isin(segments.anchors, shared_anchors[is_frequent])
    hot_windows = _split_segments(segments.where(has_hot_anchor), 1)
    hot_windows = hot_windows._replace(
        anchors=_window_hashes(layout, block, hot_windows.starts)
    )
    segments = _Segments(
        *map(np.concatenate, zip(segments.where(~has_hot_anchor), hot_windows))
    )
    segments, texts, local_messages = _deduplicate_segments(
        layout, block, segments, "window echoes"
    )
    yield from local_messages

    columns = (
        block.numbers(len(texts)),
        texts,
        *segments,
        block.ids_at(segments.starts),
    )
    yield from layout.route.scatter(
        "segments", segments.anchors % layout.parts, block.number, *columns
    )


def _window_hashes(layout: _Layout, block: _Block, starts: np.ndarray) -> np.ndarray:
    words64 = np.ndarray(len(block.content) - 7, "<u8", block.content, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, layout.length - 8, 8), layout.length - 8):
        hashes = arrays.mix64(hashes + words64[starts + offset])
    return (hashes >> 1).view(np.int64)


def _deduplicate_segments(
    layout: _Layout, block: _Block, segments: _Segments, duplicate_kind: str
) -> tuple[_Segments, pa.Array, list[Message]]:
    """Return each distinct segment's first occurrence, its bytes, and messages to this block listing duplicates."""
    lengths = segments.windows + layout.length - 1
    max_length = layout.most_windows + layout.length - 1
    padded = sliding_window_view(
        np.append(block.content, np.zeros(max_length, np.uint8)), max_length
    )
    in_segment = np.tri(max_length, dtype=bool)[lengths - 1]
    texts = binary_array(
        padded[segments.starts][in_segment], lengths_to_offsets(lengths)
    )
    _, starts, windows = segments
    first_starts = _min_per_group(texts.dictionary_encode().indices.to_numpy(), starts)
    is_first = starts == first_starts
    is_repeat = block.ids_at(starts) > block.ids_at(first_starts)
    is_local_dup = ~is_first & ~is_repeat
    local_messages = [
        *_emit_to_own_block(
            layout, block.number, "repeats", starts[is_repeat], windows[is_repeat]
        ),
        *_emit_to_own_block(
            layout,
            block.number,
            duplicate_kind,
            starts[is_local_dup],
            windows[is_local_dup],
            first_starts[is_local_dup],
        ),
    ]
    return segments.where(is_first), texts.filter(is_first), local_messages


def _emit_to_own_block(
    layout: _Layout, block_id: int, kind: str, *columns: np.ndarray
) -> Iterable[Message]:
    return layout.route.scatter(
        kind, np.full(len(columns[0]), block_id), block_id, *columns
    )


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each entry's group. Group ids are zero-based."""
    minimums = np.full(len(group_ids), _MAX_ID)
    np.minimum.at(minimums, group_ids, values)
    return minimums[group_ids]


def _find_repeats(layout: _Layout, part: int, parcels: pa.Table) -> Iterator[Message]:
    """Sort a partition's suffixes in batches of anchors and emit the runs of repeated windows."""
    for kind in ("repeats", *_LOCAL_DUPLICATE_KINDS):
        if local_columns := concat_payloads(parcels, kind):
            yield from _emit_to_own_block(layout, part, kind, *local_columns)
    segment_columns = concat_payloads(parcels, "segments")
    if not segment_columns:
        return
    block_ids, texts, anchors, starts, windows, doc_ids = segment_columns
    order = np.argsort(anchors)
    anchor_offsets = run_offsets(anchors[order])
    runs = []
    for start, end in arrays.iter_chunk_ranges(
        lengths_to_offsets(windows[order] + layout.length - 1)[anchor_offsets],
        _SORT_BATCH_SIZE,
    ):
        batch_indices = order[anchor_offsets[start] : anchor_offsets[end]]
        content, bounds = arrays.to_byte_buffer(texts.take(batch_indices))
        edges = np.flatnonzero(
            np.diff(
                _repeated_windows(
                    content, bounds, doc_ids[batch_indices], layout.length
                ),
                prepend=False,
            )
        )
        segment_indices = np.searchsorted(bounds, edges[::2], "right") - 1
        runs.append(
            (
                batch_indices[segment_indices],
                edges[::2] - bounds[segment_indices],
                edges[1::2] - edges[::2],
            )
        )
    segment_indices, offsets, counts = map(np.concatenate, zip(*runs))
    yield from layout.route.scatter(
        "repeats",
        block_ids[segment_indices],
        part,
        starts[segment_indices] + offsets,
        counts,
    )


def _repeated_windows(
    content: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a per-byte mask of the starts of windows that also occur in a segment with a smaller document id."""
    sizes = np.diff(bounds)
    is_window_start = np.zeros(len(content), bool)
    is_window_start[concat_ranges(bounds[:-1], sizes - length + 1)] = True
    suffixes = suffix_array(content.astype(np.int16) + 1)
    suffixes = suffixes.compress(is_window_start[suffixes])
    prefixes = np.ndarray(
        len(content) - length + 1, f"S{length}", content, strides=(1,)
    )[suffixes]
    is_repeated = np.zeros(len(content), bool)
    doc_ids = np.repeat(doc_ids, sizes)[suffixes]
    is_repeated[suffixes] = doc_ids > _min_per_group(
        np.cumsum(run_start_mask(prefixes)) - 1, doc_ids
    )
    return is_repeated


def _repeated_runs(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and window count of a block's repeated runs, sorted and including local duplicates."""
    starts, windows = _sort_by_start(
        *concat_payloads(parcels, "repeats") or [np.zeros(0, np.int64)] * 2
    )
    for kind in _LOCAL_DUPLICATE_KINDS:
        if local_dups := concat_payloads(parcels, kind):
            dup_starts, dup_windows, first_starts = local_dups
            lo, hi = np.searchsorted(starts, [first_starts, first_starts + dup_windows])
            runs = concat_ranges(lo, hi - lo)
            shifts = np.repeat(dup_starts - first_starts, hi - lo)
            starts, windows = _sort_by_start(
                np.append(starts, starts[runs] + shifts),
                np.append(windows, windows[runs]),
            )
    return starts, windows


def _sort_by_start(
    starts: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(starts)
    return starts[order], windows[order]


def _remove_block_spans(layout: _Layout, block: _Block, parcels: pa.Table) -> pa.Table:
    starts, windows = _repeated_runs(parcels)
    ends = starts + windows + layout.length - 1
    # Runs of windows are disjoint, so their end offsets are sorted too.
    is_span_start = run_start_mask(block.rows_at(starts)) | (starts > np.roll(ends, 1))
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    edges = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(block.content)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_offsets = np.searchsorted(starts, block.bounds)
    doc_starts = block.bounds[block.rows_at(starts)]
    deduplicated_texts = binary_array(
        block.content[keep_mask],
        block.bounds - lengths_to_offsets(ends - starts)[span_offsets],
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], names=["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "removed": list_array(removed_spans, span_offsets),
            "kept": deduplicated_texts.cast(pa.binary()),
        }
    )

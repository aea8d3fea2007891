"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length.

Pieces of equal length are interchangeable, so the plan is built from the length histogram, which has at most
`capacity` rows. The n-th piece of each length is assigned to the plan's n-th slot for that length.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, struct

from ledgerlake.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from ledgerlake.llm.ordering import with_exclusive_prefix_sums
from ledgerlake.llm.packing_plan import PackingPattern, plan_sequences
from ledgerlake.llm.runtime import ScratchTables, prepare_session, select_texts
from ledgerlake.llm.token_ids import token_encoder

SEQUENCE_TOKENS = 2048
_PLACEMENT_COLUMNS = (
    "length",
    "_first_rank",
    "_end_rank",
    "_per_sequence",
    "_first_sequence",
    "_first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split it into pieces of `capacity` tokens; the first may be shorter.

    An empty or null text yields one piece containing only `end_id`. Every row produces its own pieces, even if
    its id is null or duplicated.

    Returns:
        `doc_id`, `piece` (zero-based index), `start` (token offset in the document), `length`, and `ids` as
        little-endian unsigned 32-bit integers.
    """
    definition = prepare_session(docs.sparkSession).sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    split_batches = partial(_pieces, definition, capacity, end_id)
    return select_texts(docs).mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _pieces(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = token_encoder(definition.value)(batch["text"])
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        full_pieces, remainders = np.divmod(np.diff(offsets), capacity)
        row_indices = np.repeat(np.arange(len(batch)), full_pieces + 1)
        piece_indices = concat_ranges(0, full_pieces + 1)
        first_lengths = remainders[row_indices] + 1
        lengths = np.where(piece_indices == 0, first_lengths, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": first_lengths + piece_indices * capacity - lengths,
                "length": lengths,
                "ids": binary_array(
                    token_ids.view(np.uint8),
                    lengths_to_offsets(lengths * token_ids.itemsize),
                ).cast(pa.binary()),
            }
        )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` (consecutive from 0) and `offset` (no gaps within a sequence) to `tokenize_and_split` rows.

    Only `doc_id`, `piece` and `length` are required; other columns are passed through. Pieces of equal length
    are assigned to slots in `doc_id`, `piece` order, and each duplicate row gets its own slot.
    """
    spark = prepare_session(pieces.sparkSession)
    with ScratchTables() as scratch:
        pieces = scratch.store(pieces.drop("sequence_id", "offset"))
        histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
        placements = _compute_placements(plan_sequences(histogram, capacity), histogram)
        keyed = pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
        ranked = with_exclusive_prefix_sums(
            keyed, ["length", "doc_id", "piece"], {"rank": lit(1)}
        )
    # The plan is safe to broadcast: it has a few rows per possible length, regardless of the number of pieces.
    joined = ranked.join(broadcast(spark.createDataFrame(placements)), "length")
    return joined.where("rank >= _first_rank AND rank < _end_rank").selectExpr(
        "row.*",
        "_first_sequence + (rank - _first_rank) DIV _per_sequence AS sequence_id",
        "_first_offset + (rank - _first_rank) % _per_sequence * length AS offset",
    )


def _compute_placements(
    plan: list[PackingPattern], histogram: dict[int, int]
) -> pa.Table:
    """Return the range of piece ranks and the starting sequence and offset for each length in each pattern."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(
            lengths,
            itertools.accumulate((histogram[length] for length in lengths), initial=0),
        )
    )
    rows, sequence_id = [], 0
    for pattern in plan:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += pattern.sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and the `doc_ids` and `lengths` of its pieces."""
    sorted_pieces = expr(
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )

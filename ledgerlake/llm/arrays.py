"""NumPy and Arrow helpers for the work inside tasks.

A list of lists is held as its `values` and its `bounds`: list `i` is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of this size, whose temporary arrays stay in the processor's cache.
BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 1 << 12

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`start, start + 1, ...` for each start and length, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list; 0 for an empty one."""
    totals = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = np.flatnonzero(np.diff(bounds))
    totals[filled] = np.add.reduceat(values, bounds[filled], dtype=totals.dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct one of some natural numbers, with its positions in order."""
    narrow = values.astype(np.min_scalar_type(values.max(initial=0)))
    order = np.argsort(narrow, kind="stable")
    bounds = run_offsets(narrow[order])
    for start, end in zip(bounds, bounds[1:]):
        yield int(narrow[order[start]]), order[start:end]


def dense_rank_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them. Only the distinct ones are sorted."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return distinct[order], places[encoded.indices.to_numpy()]


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of texts, none of which is null."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of `as_bytes`."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_chunk_ranges(
    bounds: np.ndarray, size: int, most_lists: int | None = None
) -> Iterator[tuple[int, int]]:
    """`(first, end)` of consecutive lists that hold at most `size` values together, or of one larger list."""
    first = 0
    while first < len(bounds) - 1:
        end = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        end = min(end, first + most_lists) if most_lists else end
        yield first, end
        first = end


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """The texts in consecutive blocks of at most `BLOCK_ROWS` rows and about `size` bytes; at least one block."""
    if not len(texts):
        yield texts
    for first, end in iter_chunk_ranges(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), size, BLOCK_ROWS
    ):
        yield texts[first:end]

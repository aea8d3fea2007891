"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ledgerlake.llm.arrays import (
    BLOCK_BYTES,
    GOLDEN_GAMMA,
    to_byte_buffer,
    iter_text_blocks,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()


def word_hashes(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets. A word is a run of non-separator bytes, with A-Z lower-cased."""
    hashes, counts = zip(
        *(_hashes_and_counts(block, separators) for block in iter_text_blocks(texts))
    )
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


def _hashes_and_counts(
    texts: pa.Array, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = to_byte_buffer(texts)
    terms = _byte_values(separators).take(content)
    in_word = terms != 0
    is_boundary = np.append(True, ~in_word)
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    # Polynomial hash of each word's bytes, rescaled to be independent of position. Separators contribute zero.
    powers, inverse_powers = _powers(max(len(content), BLOCK_BYTES))
    terms *= powers[: len(terms)]
    return mix64(np.add.reduceat(terms, starts) * inverse_powers[starts]), np.diff(
        np.searchsorted(starts, offsets)
    )


@lru_cache
def _byte_values(separators: bytes) -> np.ndarray:
    values = mix64(np.frombuffer(bytes(range(256)).lower(), np.uint8) + GOLDEN_GAMMA)
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (GOLDEN_GAMMA, pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    )


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `width`-word shingle hashes and per-text offsets. Shorter texts yield one shingle, or none if empty."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return mix64(
        hashes[concat_ranges(padded_offsets[:-1], counts)]
    ), lengths_to_offsets(counts)

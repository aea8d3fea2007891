"""BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity for bags of word shingles.

The similarity of two bags is the sum of per-shingle minimum counts divided by the sum of maximum counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    parent_indices,
    positions_by_value,
    concat_ranges,
)
from ledgerlake.llm.words import shingle_hashes, word_hashes

_ELEMENT_BITS = 48
# Use integer ticks so that the sum of inter-arrival times doesn't depend on how it is split into steps.
_TICKS_PER_UNIT = float(1 << 44)
_NEVER = np.iinfo(np.int64).max
_POINTS_PER_STEP = 1 << 13
_COLUMNS_PER_PRODUCT = 1 << 13


class ShingleBags(NamedTuple):
    """Distinct shingles and their counts for a batch of texts, sorted by text and then by shingle."""

    keys: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return (self.keys >> _ELEMENT_BITS).view(np.int64)

    @property
    def elements(self) -> np.ndarray:
        return self.keys & ((1 << _ELEMENT_BITS) - 1)


def build_shingle_bags(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleBags:
    """Build shingle bags for fewer than 65,536 texts. Text is lowercased and split on whitespace."""
    if len(texts) >> (64 - _ELEMENT_BITS):
        raise ValueError("Too many texts at once")
    hashes, offsets = shingle_hashes(*word_hashes(pc.utf8_lower(texts)), width)
    keys = parent_indices(offsets).view(np.uint64) << _ELEMENT_BITS | hashes >> (
        64 - _ELEMENT_BITS
    )
    return ShingleBags(*np.unique(keys, return_counts=True), np.diff(offsets))


def compute_signatures(bags: ShingleBags, num_hashes: int) -> np.ndarray:
    """Compute `num_hashes` values per bag. Two bags match in each slot with probability equal to their similarity.

    Every element has a Poisson process for each weight level 1, 2, 3, ..., whose points are assigned to random
    signature slots. A slot keeps the earliest point from any level up to the element's weight. The levels form
    a binary tree. Only the processes of the subtrees (0, 1], (1, 2], (2, 4], ... are simulated, and a point's
    level is chosen with one random bit per branch, so the cost is logarithmic in the weight. A process stops
    once its time exceeds every value in the signature.
    """
    signatures = np.full((len(bags.totals), num_hashes), _NEVER)
    num_subtrees = 1 + np.frexp(bags.weights - 1)[1]
    depth = concat_ranges(0, num_subtrees)
    rows = np.repeat(bags.rows, num_subtrees)
    weights = np.repeat(bags.weights, num_subtrees)
    lower_bounds = (1 << depth) >> 1
    # One column per active process: row index, level count, levels within the weight, current time and seed.
    seeds = mix64(
        np.repeat(bags.elements, num_subtrees) << 8 | depth.view(np.uint64)
    ).view(np.int64)
    processes = np.stack(
        [
            rows,
            np.maximum(lower_bounds, 1),
            weights - lower_bounds,
            np.zeros_like(rows),
            seeds,
        ]
    )
    num_points = 0
    while processes.shape[1]:
        rows, levels, valid_levels, times, seeds = processes
        steps = np.arange(
            num_points, num_points + 1 + _POINTS_PER_STEP // len(rows), dtype=np.uint64
        )
        num_points += len(steps)
        draws = mix64(seeds.view(np.uint64) + steps[:, None] * GOLDEN_GAMMA)
        interarrival_times = np.log(((draws >> 11).view(np.int64) + 1) * 2.0**-53) * (
            -_TICKS_PER_UNIT / levels
        )
        arrival_times = times + np.cumsum(interarrival_times.astype(np.int64), axis=0)
        draws = mix64(draws).view(np.int64)
        slots = rows * num_hashes + ((draws & 0xFFFFFFFF) * num_hashes >> 32)
        is_valid = (draws >> 32) & (levels - 1) < valid_levels
        np.minimum.at(
            signatures.reshape(-1),
            slots.ravel(),
            np.where(is_valid, arrival_times, _NEVER).ravel(),
        )
        times[:] = arrival_times[-1]
        processes = processes.compress(times < signatures.max(axis=1)[rows], axis=1)
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key for each band of each signature."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in (
        signatures.view(np.uint64)
        .reshape(len(signatures), num_bands, signatures.shape[1] // num_bands)
        .transpose(2, 0, 1)
    ):
        keys = mix64(keys * GOLDEN_GAMMA + row)
    return keys.view(np.int64)


def _weighted_jaccard(intersection: np.ndarray, total_weight: np.ndarray) -> np.ndarray:
    """Compute weighted Jaccard similarity, defined as 1.0 for two empty bags."""
    return np.where(
        total_weight > 0, intersection / np.maximum(total_weight - intersection, 1), 1.0
    )


def similarity_by_row(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Return the similarity between each bag in `left` and the bag at the same index in `right`."""
    _, left_idx, right_idx = np.intersect1d(
        left.keys, right.keys, assume_unique=True, return_indices=True
    )
    min_weights = np.minimum(left.weights[left_idx], right.weights[right_idx])
    return _weighted_jaccard(
        np.bincount(left.rows[left_idx], min_weights, len(left.totals)),
        left.totals + right.totals,
    )


def similarity_matrix(bags: ShingleBags) -> np.ndarray:
    """Return the pairwise similarity matrix. Intended for a few hundred bags."""
    # Treating each occurrence of a shingle as a distinct element makes the intersection a binary dot product.
    rows = np.repeat(bags.rows, bags.weights)
    occurrences = (
        np.repeat(bags.elements, bags.weights)
        + concat_ranges(0, bags.weights).view(np.uint64) * GOLDEN_GAMMA
    )
    _, columns, doc_freq = np.unique(
        occurrences, return_inverse=True, return_counts=True
    )
    is_shared = (doc_freq > 1)[columns]
    rows = rows[is_shared]
    columns = (np.cumsum(doc_freq > 1) - 1)[columns[is_shared]]
    intersection = np.zeros((len(bags.totals),) * 2)
    for _, block_indices in positions_by_value(columns // _COLUMNS_PER_PRODUCT):
        block_columns = columns[block_indices] % _COLUMNS_PER_PRODUCT
        incidence = np.zeros((len(bags.totals), block_columns.max() + 1), np.float32)
        incidence[rows[block_indices], block_columns] = 1
        intersection += incidence @ incidence.T
    np.fill_diagonal(intersection, bags.totals)
    return _weighted_jaccard(intersection, bags.totals[:, None] + bags.totals)

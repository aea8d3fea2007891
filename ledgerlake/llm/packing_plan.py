"""Plan the bin packing of pieces into sequences using only the histogram of piece lengths.

A plan is a list of patterns, each with the number of sequences that use it. Every step exhausts, or nearly
exhausts, a piece length or a class of gaps, so plan size and cost depend on the capacity, not the piece count.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that contain exactly the given pieces, each with a total length of at most `capacity`.

    In descending length order, each piece is combined with up to three others that fill the sequence exactly.
    Pieces with no exact complement are then packed with best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    pool = _PiecePool(histogram, capacity)
    exact_patterns = []
    for length in sorted(histogram, reverse=True):
        while pool.counts[length] and (lengths := pool.completed(length)):
            exact_patterns.append(PackingPattern(lengths, pool.take(lengths)))
    remaining = {
        length: int(count) for length, count in enumerate(pool.counts) if count
    }
    return exact_patterns + _best_fit_decreasing(remaining, capacity)


class _PiecePool:
    """Unassigned pieces, with an index of the sums reachable with one, two or three of their lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        # _ways[k][s] is the number of ordered k-tuples of available lengths that sum to s.
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self._ways.append(
                np.convolve(self._ways[-1], np.minimum(self.counts, 1))[: capacity + 1]
            )

    def completed(self, length: int) -> tuple[int, ...] | None:
        """Return `length` plus the fewest available lengths that fill a sequence exactly, or None."""
        self.counts[length] -= 1
        candidates = (
            self._summing_to(self.capacity - length, num_pieces)
            for num_pieces in range(4)
        )
        complement = next(
            (lengths for lengths in candidates if lengths is not None), None
        )
        self.counts[length] += 1
        return None if complement is None else (length, *complement)

    def _summing_to(self, target: int, num_pieces: int) -> tuple[int, ...] | None:
        """Find lengths that sum to `target`, maximising the shortest to save short pieces for small gaps."""
        if not self._ways[num_pieces][target]:
            return None
        if not num_pieces:
            return ()
        candidates = np.arange(target // num_pieces, 0, -1)
        for length in candidates[
            (self.counts[candidates] > 0)
            & (self._ways[num_pieces - 1][target - candidates] > 0)
        ].tolist():
            self.counts[length] -= 1
            complement = self._summing_to(target - length, num_pieces - 1)
            self.counts[length] += 1
            if complement is not None:
                return (*complement, length)
        return None

    def take(self, lengths: tuple[int, ...]) -> int:
        """Remove a combination from the pool as many times as possible and return that count."""
        required = Counter(lengths)
        num_sequences = int(
            min(
                self.counts[length] // per_sequence
                for length, per_sequence in required.items()
            )
        )
        for length, per_sequence in required.items():
            self.counts[length] -= per_sequence * num_sequences
            if not self.counts[length]:
                self._unindex(length)
        return num_sequences

    def _unindex(self, length: int) -> None:
        """Subtract the tuples that contain `length` one, two or three times, using the binomial theorem."""
        for num_pieces, coefficients in ((1, (1,)), (2, (2, 1)), (3, (3, 3, 1))):
            for uses, coefficient in enumerate(coefficients, 1):
                self._ways[num_pieces][uses * length :] -= (
                    coefficient * self._ways[num_pieces - uses][: -uses * length]
                )


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack with best-fit decreasing, updating all sequences that share a pattern at once."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = []

    def add_pattern(lengths: tuple[int, ...], num_sequences: int) -> None:
        if lengths and num_sequences:
            insort(
                patterns_by_gap,
                (capacity - sum(lengths), PackingPattern(lengths, num_sequences)),
            )

    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_fit = bisect_left(patterns_by_gap, (length,))
            gap, (lengths, num_sequences) = (
                patterns_by_gap.pop(best_fit)
                if best_fit < len(patterns_by_gap)
                else (capacity, ((), count))
            )
            per_sequence = min(gap // length, count)
            num_updated = min(num_sequences, count // per_sequence)
            add_pattern(lengths + (length,) * per_sequence, num_updated)
            add_pattern(lengths, num_sequences - num_updated)
            count -= per_sequence * num_updated
    return [pattern for _, pattern in patterns_by_gap]

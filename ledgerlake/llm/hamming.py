"""SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

import itertools

import numpy as np

from ledgerlake.llm.arrays import concat_ranges


def cumulative_bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Return prefix sums for each of the 64 bits: row n counts set bits in the first n hashes, from n = 0."""
    bit_counts = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64),
        axis=0,
        dtype=np.int32,
        out=bit_counts[1:],
    )
    return bit_counts


def simhash_windows(
    bit_counts: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the SimHash of each window of `window_size` hashes by bitwise majority vote, counting duplicates."""
    return np.packbits(
        bit_counts[starts + window_size] - bit_counts[starts] > window_size // 2
    ).view(np.uint64)


class HammingIndex:
    """Finds all fingerprints within Hamming distance `radius` of a query.

    The bits are split into blocks. Two fingerprints within the radius differ by at most `radius // num_blocks`
    bits in at least one block, so each fingerprint is indexed under every value within that distance of each block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, num_blocks: int) -> None:
        self._indexed = fingerprints
        self._radius = radius
        self._tables = []
        for bits in np.array_split(np.arange(64), num_blocks):
            bits = [1 << bit for bit in bits.tolist()]
            flip_masks = [
                sum(flipped)
                for n in range(radius // num_blocks + 1)
                for flipped in itertools.combinations(bits, n)
            ]
            keys = (
                (fingerprints[:, None] & sum(bits)) ^ np.array(flip_masks, np.uint64)
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (sum(bits), keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        encoded_pairs = []
        for mask, keys, indices in self._tables:
            start, end = (
                np.searchsorted(keys, queries & mask, side)
                for side in ("left", "right")
            )
            query_idx = np.repeat(np.arange(len(queries)), end - start)
            candidate_idx = indices[concat_ranges(start, end - start)]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self._indexed[candidate_idx])
                <= self._radius
            )
            encoded_pairs.append(
                query_idx[within_radius] * len(self._indexed)
                + candidate_idx[within_radius]
            )
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), len(self._indexed))

"""Vectorised suffix array construction using the DC3 (skew) algorithm (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.arrays import run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    num_mod0 = (size + 2) // 3
    text = np.zeros(3 * num_mod0 + 3, np.int64)
    text[:size] = symbols
    alphabet_size = int(text.max()) + 1
    rank_radix = size + 2
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * max(alphabet_size, rank_radix) >> 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at positions 1 and 2 modulo 3. If there are duplicates, recurse on their ranks.
    num_mod2 = size // 3
    triples = (
        np.concatenate([pairs[1::3][:num_mod0], pairs[2::3][:num_mod2]]) * alphabet_size
    )
    triples += np.concatenate([text[3::3][:num_mod0], text[4::3][:num_mod2]])
    order, triples = _sort_with_indices(triples)
    triple_ranks = np.cumsum(run_start_mask(triples))
    if triple_ranks[-1] < len(triple_ranks):
        reduced = np.empty_like(triple_ranks)
        reduced[order] = triple_ranks
        order = suffix_array(reduced)
    is_mod2 = order >= num_mod0
    sample = 3 * order + 1 - is_mod2 * (3 * num_mod0 - 1)
    if size % 3 == 1:
        # Drop the leading empty suffix, a sentinel that terminates the first half of the reduced string.
        sample, is_mod2 = sample[1:], is_mod2[1:]
    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Merge the mod-0 suffixes with the sample, comparing one or two symbols and then the next sampled suffix's rank.
    mod1_keys = text[:-1] * rank_radix + rank[1:]
    mod2_keys = pairs[:-1] * rank_radix + rank[2:]
    mod0_suffixes, mod0_keys = _sort_with_indices(mod1_keys[:size:3])
    mod0_suffixes *= 3
    positions = np.arange(num_mod0)
    positions += np.searchsorted(mod1_keys[sample.compress(~is_mod2)], mod0_keys)
    positions += np.searchsorted(
        mod2_keys[sample.compress(is_mod2)], mod2_keys[mod0_suffixes]
    )
    merged = np.empty(size, np.int64)
    is_sampled = np.ones(size, bool)
    merged[positions], is_sampled[positions] = mod0_suffixes, False
    merged[np.flatnonzero(is_sampled)] = sample
    return merged


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. Avoids argsort by packing each index into its key when both fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max()) >> (63 - index_bits):
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits

"""Detect exact and near-duplicate occurrences of benchmark items in documents.

Every sliding window with the same word count as a benchmark item is a candidate. Its SimHash fingerprint is
looked up in the index for items of that size, and each item within the Hamming radius is verified using the
exact weighted Jaccard similarity of the two shingle bags. A window is pruned before fingerprinting if too few
of its shingles occur anywhere in the benchmark to reach the threshold.

The documents are never shuffled. The benchmark is broadcast in shards of bounded size, one per pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ledgerlake.llm.arrays import (
    GOLDEN_GAMMA,
    iter_text_blocks,
    lengths_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    sums,
)
from ledgerlake.llm.hamming import HammingIndex, cumulative_bit_counts, simhash_windows
from ledgerlake.llm.runtime import (
    prepare_session,
    map_texts,
    materialize_to_scratch,
    text_or_empty,
)
from ledgerlake.llm.words import WHITESPACE_AND_PUNCTUATION, shingle_hashes, word_hashes

_MATCHES_SCHEMA = "array<struct<item_id: long, similarity: double, first_word: long>>"
_FILTER_BITS = 23
_SHINGLES_PER_BATCH = 1 << 18
# Non-ASCII characters other than letters, digits and combining marks: typographic quotes, dashes, bullets, spaces.
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria and search settings for benchmark overlap detection.

    Attributes:
        shingle_words: Words per shingle. Shorter items must match word for word.
        threshold: Minimum weighted Jaccard similarity, with shingles weighted by occurrence count.
        radius: Maximum Hamming distance between 64-bit fingerprints. With the defaults, recall is about 99%
            for windows exactly at the threshold, and exact matches are always found.
        index_blocks: Number of blocks in the Hamming index. Does not affect the result.
        items_per_pass: Approximate number of items broadcast per pass.
        bytes_per_pass: Approximate bytes of item text broadcast per pass.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    index_blocks: int = 6
    items_per_pass: int = 20_000
    bytes_per_pass: int = 8 << 20


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a `matches` array, sorted by `item_id`, with the `similarity` and `first_word` of each item's best match.

    The benchmark has an integer `item_id` and a `text`. Matching is case-insensitive, and punctuation, symbols
    and whitespace in any script act only as word separators. Ties go to the earliest window. Texts and items
    that are null or have no words never match, and duplicate items count once. Rows are searched independently,
    so ids may be missing or duplicated.
    """
    spark = prepare_session(docs.sparkSession)
    items_df = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    num_items, total_bytes = items_df.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    num_passes = max(
        1,
        math.ceil(num_items / config.items_per_pass),
        math.ceil((total_bytes or 0) / config.bytes_per_pass),
    )
    df = docs.select(
        "text", struct("*").alias("row"), array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for pass_idx in range(num_passes):
        shard = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_passes)) == pass_idx
        ).toArrow()
        index = spark.sparkContext.broadcast(BenchmarkIndex(shard, config))
        df = materialize_to_scratch(df) if pass_idx else df
        df = df.withColumn(
            "matches",
            concat(
                "matches", map_texts(partial(_find_matches, index), _MATCHES_SCHEMA)
            ),
        )
    input_columns = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "matches"
    )
    return df.select(*input_columns, sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows for which `with_benchmark_matches` finds no match, preserving the input columns."""
    annotated_df = with_benchmark_matches(
        docs.select("text", struct("*").alias("row")), benchmark, config
    )
    return annotated_df.where(F.size("matches") == 0).select("row.*")


def _find_matches(index: Broadcast, texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [index.value.matches(block) for block in iter_text_blocks(texts, 2 << 20)]
    )


def _words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    return word_hashes(normalised, WHITESPACE_AND_PUNCTUATION)


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)


def _bags_to_sets(bags: np.ndarray) -> np.ndarray:
    """Convert each row of hashes to a set by mapping the n-th occurrence of a hash to a distinct element."""
    bags = np.sort(bags, axis=1)
    positions = np.arange(bags.shape[1], dtype=np.uint64)
    run_starts = np.maximum.accumulate(
        positions * (bags != np.roll(bags, 1, axis=1)), axis=1
    )
    return bags + (positions - run_starts) * GOLDEN_GAMMA


class _ItemSizeGroup:
    """Benchmark items with exactly `size` shingles, built from their indices and one row of shingles per item."""

    def __init__(
        self, item_indices: np.ndarray, bags: np.ndarray, config: OverlapConfig
    ) -> None:
        self.size = bags.shape[1]
        shared_counts = np.arange(self.size + 1)
        self._similarities = shared_counts / (2 * self.size - shared_counts)
        self.least_shared = max(
            1, int(np.searchsorted(self._similarities, config.threshold))
        )
        self._numbers = item_indices
        self._sets = _bags_to_sets(bags)
        fingerprints = np.concatenate(
            [
                simhash_windows(cumulative_bit_counts(bag), np.zeros(1, int), self.size)
                for bag in bags
            ]
        )
        self._index = HammingIndex(fingerprints, config.radius, config.index_blocks)

    def verified(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window start, item index and similarity of each verified match. `starts` must be ascending."""
        steps = np.minimum(np.diff(starts, append=starts[-1] + self.size), self.size)
        fingerprints = simhash_windows(
            cumulative_bit_counts(hashes[concat_ranges(starts, steps)]),
            lengths_to_offsets(steps)[:-1],
            self.size,
        )
        window_idx, item_idx = self._index.near(fingerprints)
        shared_counts = np.zeros(len(window_idx), np.int64)
        for pairs in _iter_window_batches(np.arange(len(window_idx)), self.size):
            window_sets = _bags_to_sets(
                hashes[starts[window_idx[pairs], None] + np.arange(self.size)]
            )
            merged = np.sort(
                np.hstack([window_sets, self._sets[item_idx[pairs]]]), axis=1
            )
            shared_counts[pairs] = (merged[:, 1:] == merged[:, :-1]).sum(axis=1)
        is_match = shared_counts >= self.least_shared
        return (
            starts[window_idx[is_match]],
            self._numbers[item_idx[is_match]],
            self._similarities[shared_counts[is_match]],
        )


def _iter_window_batches(windows: np.ndarray, window_size: int) -> Iterator[np.ndarray]:
    """Split windows into batches to limit the memory used by their shingles."""
    batch_size = max(16, _SHINGLES_PER_BATCH // window_size)
    return (
        windows[start : start + batch_size]
        for start in range(0, len(windows), batch_size)
    )


class BenchmarkIndex:
    """Fingerprints and shingles of benchmark items, grouped by shingle width and shingle count."""

    def __init__(self, items: pa.Table, config: OverlapConfig) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._in_benchmark = np.zeros(1 << _FILTER_BITS, bool)
        self._by_width: dict[int, list[_ItemSizeGroup]] = {}
        words, word_offsets = _words(items["text"])
        widths = np.minimum(np.diff(word_offsets), config.shingle_words)
        for width in set(widths.tolist()) - {0}:
            hashes, offsets = shingle_hashes(words, word_offsets, width)
            sizes = np.diff(offsets) * (widths == width)
            for size in sorted(set(sizes.tolist()) - {0}):
                item_indices = np.flatnonzero(sizes == size)
                bags = hashes[offsets[item_indices, None] + np.arange(size)]
                self._in_benchmark[_filter_slots(bags)] = True
                self._by_width.setdefault(width, []).append(
                    _ItemSizeGroup(item_indices, bags, config)
                )

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return the best-matching window for every benchmark item found in each text."""
        empty = np.zeros(0, np.int64)
        match_batches = [
            (empty, empty, np.zeros(0), empty),
            *self._matching_windows(*_words(texts)),
        ]
        rows, item_indices, similarities, first_words = map(
            np.concatenate, zip(*match_batches)
        )
        order = np.lexsort((first_words, -similarities))
        best = order[
            np.unique((rows * len(self._ids) + item_indices)[order], return_index=True)[
                1
            ]
        ]
        fields = [
            self._ids.take(item_indices[best]),
            similarities[best],
            first_words[best],
        ]
        matches = pa.StructArray.from_arrays(
            fields, names=["item_id", "similarity", "first_word"]
        )
        return list_array(
            matches, np.searchsorted(rows[best], np.arange(len(texts) + 1))
        )

    def _matching_windows(
        self, words: np.ndarray, word_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for width, groups in self._by_width.items():
            hashes, offsets = shingle_hashes(words, word_offsets, width)
            is_hit = self._in_benchmark[_filter_slots(hashes)]
            lengths = np.diff(offsets) * (
                sums(is_hit, offsets) >= groups[0].least_shared
            )
            candidates = concat_ranges(offsets[:-1], lengths)
            hashes = hashes[candidates]
            cumulative_hits = lengths_to_offsets(is_hit[candidates])
            offsets = lengths_to_offsets(lengths)
            rows = parent_indices(offsets)
            for group in groups:
                starts = np.flatnonzero(
                    cumulative_hits[group.size :] - cumulative_hits[: -group.size]
                    >= group.least_shared
                )
                for batch in _iter_window_batches(
                    starts[rows[starts] == rows[starts + group.size - 1]], group.size
                ):
                    match_starts, item_indices, similarities = group.verified(
                        hashes, batch
                    )
                    yield rows[
                        match_starts
                    ], item_indices, similarities, match_starts - offsets[
                        rows[match_starts]
                    ]

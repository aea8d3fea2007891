"""Identify languages using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest known context.
If it was never seen in that context, the model escapes to the next shorter one and excludes the bytes already
ruled out. The counts are not updated during encoding, and the predicted language is the one that encodes the
text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ledgerlake.llm.arrays import (
    to_byte_buffer,
    iter_text_blocks,
    dense_rank_values,
    run_offsets,
    sums,
)
from ledgerlake.llm.runtime import prepare_session, map_texts, text_or_empty
from ledgerlake.llm.sampling import sample_per_label

UNDETERMINED = "und"

# Bits per symbol in a packed n-gram (a byte and its context). A symbol is the byte plus 1, or 0 for left padding.
_SYMBOL_BITS = 9
_MAX_CONTEXT_ORDER = 63 // _SYMBOL_BITS - 1
_ENCODE_BATCH_BYTES = 2 << 20


class _TreeLevel(NamedTuple):
    """The nodes of a context tree at one depth. Each array ends with a sentinel that never matches."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    # Total count, in the next shorter context, of the bytes seen in this context. Excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """PPM statistics for one language. A context's escape count is the number of distinct bytes seen after it."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            suffixes, inverse = dense_rank_values(_ngram_suffix(ngrams, depth + 1))
            suffix_counts = np.bincount(inverse, counts)
            offsets = run_offsets(suffixes >> _SYMBOL_BITS)
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _ngram_suffix(suffixes, depth))
                ]
            else:
                parent_counts = np.ones(len(suffixes))
            contexts = suffixes[offsets[:-1]] >> _SYMBOL_BITS
            totals = sums(suffix_counts, offsets)
            columns = (
                suffixes,
                suffix_counts,
                contexts,
                totals,
                np.diff(offsets),
                sums(parent_counts, offsets),
            )
            self._levels.append(
                _TreeLevel(
                    *(np.append(column, np.iinfo(np.int64).max) for column in columns)
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probability = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes, inverse = dense_rank_values(
                _ngram_suffix(ngrams[pending], depth + 1)
            )
            node = np.searchsorted(level.contexts, suffixes >> _SYMBOL_BITS)
            entry = np.searchsorted(level.grams, suffixes)
            has_context = (level.contexts[node] == suffixes >> _SYMBOL_BITS)[inverse]
            has_ngram = (level.grams[entry] == suffixes)[inverse]
            active = pending[has_context]
            node = node[inverse[has_context]]
            entry = entry[inverse[has_context]]
            frequency = np.where(
                has_ngram[has_context], level.counts[entry], level.distinct[node]
            )
            probability[active] *= frequency / (
                level.totals[node] - excluded[active] + level.distinct[node]
            )
            excluded[active] = level.excluded[node]
            pending = pending[~has_ngram]
        probability[pending] /= 256 - excluded[pending]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def with_languages(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language (`lang_pred`), its probability (`score`) and its `bits_per_byte`.

        The score is normalized over all languages and a raw-byte baseline, so text in an unknown language scores low.
        Predictions depend only on the text, so ids may be missing or duplicated. Ties go to the first language by
        name. A text that is null or has no letters gets `UNDETERMINED`, a score of 0 and null `bits_per_byte`, as
        does every text if no language was fitted.
        """
        # Safe to broadcast: the trees have at most one node per depth for each byte of the bounded training sample.
        models = prepare_session(docs.sparkSession).sparkContext.broadcast(self)
        schema = "struct<lang: string, score: double, bits_per_byte: double>"
        raw_prediction = (
            map_texts(lambda texts: models.value._best(texts), schema)
            if self.trees
            else lit(None).cast(schema)
        )
        prediction = when(text_or_empty().rlike(r"\p{L}"), col("lang_pred"))
        return docs.withColumn("lang_pred", raw_prediction).withColumns(
            {
                "lang_pred": coalesce(prediction["lang"], lit(UNDETERMINED)),
                "score": coalesce(prediction["score"], lit(0.0)),
                "bits_per_byte": prediction["bits_per_byte"],
            }
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows whose language is identified with at least `min_score`, preserving the input columns."""
        scored = self.with_languages(docs.select("text", struct("*").alias("row")))
        return scored.where(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        ).select("row.*")

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        lengths = []
        for block in iter_text_blocks(texts, _ENCODE_BATCH_BYTES):
            ngrams, offsets = _extract_ngrams(block, self.order)
            unique_ngrams, inverse = dense_rank_values(ngrams)
            lengths.append(
                [
                    sums(tree.bits(unique_ngrams).take(inverse), offsets)
                    for tree in self.trees.values()
                ]
            )
        return np.concatenate(lengths, axis=1).T

    def _best(self, texts: pa.Array) -> pa.Array:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        num_bytes = pc.binary_length(texts).to_numpy()
        candidate_bits = np.column_stack([bits, 8.0 * num_bytes])
        columns = {
            "lang": pa.array(list(self.trees)).take(bits.argmin(axis=1)),
            "score": np.exp2(
                -np.logaddexp2.reduce(min_bits[:, None] - candidate_bits, axis=1)
            ),
            "bits_per_byte": min_bits / np.maximum(num_bytes, 1),
        }
        return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def fit_language_models(
    df: DataFrame, lang: Column, order: int = 4, bytes_per_language: int = 4 << 20
) -> LanguageModels:
    """Fit models with contexts of up to `order` bytes on about `bytes_per_language` of sampled `text` per language.

    Rows with a null `lang` are skipped, duplicate rows count once, and a language without text gets no model.
    """
    if not 0 <= order <= _MAX_CONTEXT_ORDER:
        raise ValueError(f"The order must lie between 0 and {_MAX_CONTEXT_ORDER}")
    prepare_session(df.sparkSession)
    sample = sample_per_label(df, lang, bytes_per_language)
    counts = sample.mapInArrow(
        partial(_count_ngrams, order), "label string, gram long, count long"
    )
    counts = (
        counts.groupBy("label", "gram").agg(F.sum("count").alias("count")).toArrow()
    )
    trees = {}
    for label in sorted(counts["label"].unique().to_pylist()):
        label_counts = counts.filter(pc.equal(counts["label"], label))
        trees[label] = ContextTree(
            label_counts["gram"].to_numpy(), label_counts["count"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << _SYMBOL_BITS * length) - 1)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte, and the offsets of the texts."""
    buffer, offsets = to_byte_buffer(texts)
    symbols = np.append(np.zeros(order, np.int16), buffer.astype(np.int16) + 1)
    ngrams = np.zeros(len(buffer), np.int64)
    for position in range(order + 1):
        ngrams <<= _SYMBOL_BITS
        ngrams |= symbols[position : position + len(ngrams)]
    for position in range(order):
        boundary_idx = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[boundary_idx] = _ngram_suffix(ngrams[boundary_idx], position + 1)
    return ngrams, offsets


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            ngrams, _ = _extract_ngrams(
                batch["text"].filter(pc.equal(batch["label"], label)), order
            )
            ngrams, counts = np.unique(ngrams, return_counts=True)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )

"""A linear toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Each feature is the square root of an n-gram's term frequency, multiplied by its log-count ratio between toxic
and clean texts. A logistic regression is fitted on these features (Wang and Manning, 2012), so regularisation
suppresses the n-grams that naive Bayes finds uninformative. N-grams are extracted from lower-cased, space-padded
words, so that misspelt and inflected insults share most of their features with the standard forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, log, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerlake.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    binary_array,
    iter_text_blocks,
    lengths_to_offsets,
    list_array,
    parent_indices,
    sums,
)
from ledgerlake.llm.runtime import ScratchTables, prepare_session, map_texts
from ledgerlake.llm.sampling import sample_per_label
from ledgerlake.llm.words import WHITESPACE
from ledgerlake.operators.joins import union_all

_FEATURE_BITS = 22
# Other symbols are not separators, because they are often substituted for letters.
_SEPARATORS = WHITESPACE + b'.,;:!?"()[]|'
_SEPARATORS_TO_SPACES = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)
# Added to the word count when computing frequencies per 100 words, so one word can't dominate a very short text.
_ADDED_WORDS = 30
# Use few partitions, since the sample is bounded and each solver iteration runs a Spark job.
_FITTING_PARTITIONS = 8


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters for the toxicity classifier.

    Attributes:
        sizes: N-gram lengths, in characters.
        rows_per_label: Maximum number of documents sampled for each of the two labels.
        bytes_per_label: Size limit of the training text for each label, in bytes.
        features: Number of hashed n-grams to select, ranked by the significance of their log-count ratio.
        smoothing: Additive smoothing for the naive Bayes counts.
        penalty: L2 regularisation strength.
        iterations: Maximum number of solver iterations.
    """

    sizes: tuple[int, ...] = (3, 4, 5, 6, 7, 8)
    rows_per_label: int = 20_000
    bytes_per_label: int = 24 << 20
    features: int = 2048
    smoothing: float = 1.0
    penalty: float = 1e-3
    iterations: int = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected n-grams, their weights (scaled by log-count ratio) and the intercept."""

    sizes: tuple[int, ...]
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add `score`, from 0 to 1, and `predicted`, which is 1 when the score is at least 0.5.

        Both depend only on the text, so ids may be missing or duplicated. An empty or null text has no n-grams.
        """
        prepare_session(docs.sparkSession)
        scored = docs.withColumn("score", map_texts(self.probabilities, "double"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        indices, values, offsets = _sqrt_term_frequencies(
            texts, self.sizes, self.features
        )
        log_odds = self.intercept + sums(self.weights[indices] * values, offsets)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a classifier on a bounded sample of `docs`, joined on `doc_id` to `labels` (`toxic` is 1 or 0).

    Rows with a null id or label are skipped, and duplicate rows count once. If either class has no examples, every
    text is scored with the smoothed class prior, which is just under 0.5 when there are no examples at all.
    """
    # Import lazily: executors load this module for scoring and don't need Spark ML.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import VectorUDT

    prepare_session(docs.sparkSession)
    # Sample the labels first so they are small enough to broadcast, which avoids shuffling the corpus.
    keyed_labels = labels.where("doc_id IS NOT NULL").select(
        "doc_id", col("toxic").cast("int")
    )
    sampled_labels = union_all(
        keyed_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(config.rows_per_label)
        for label in (0, 1)
    )
    with ScratchTables() as scratch:
        labelled = docs.select("doc_id", "text").join(
            broadcast(scratch.store(sampled_labels)), "doc_id"
        )
        sample = sample_per_label(
            scratch.store(labelled), col("toxic"), config.bytes_per_label
        )
        sample = sample.withColumn("label", col("label") == 1).sortWithinPartitions(
            "text", "label"
        )
        sample = scratch.store(sample).coalesce(_FITTING_PARTITIONS)
        num_positives, num_examples = sample.agg(count_if("label"), count("*")).first()
        features, ratios = _log_count_ratios(scratch, sample, config)
        if num_positives in (0, num_examples) or not len(features):
            prior_log_odds = np.log(
                (num_positives + 1) / (num_examples - num_positives + 1.01)
            )
            return ToxicityModel(
                config.sizes, features[:0], ratios[:0], float(prior_log_odds)
            )
        vectorize = partial(
            _build_feature_vectors,
            config.sizes,
            features,
            ratios,
            to_arrow_type(VectorUDT.sqlType()),
        )
        vectors = sample.mapInArrow(
            vectorize, StructType().add("label", "double").add("features", VectorUDT())
        )
        estimator = LogisticRegression(
            regParam=config.penalty, maxIter=config.iterations, standardization=False
        )
        model = estimator.fit(scratch.store(vectors).coalesce(_FITTING_PARTITIONS))
    return ToxicityModel(
        config.sizes, features, ratios * model.coefficients.toArray(), model.intercept
    )


class _EncodedWords:
    """Dictionary-encoded words of a text batch: `numbers` holds word ids and `distinct` is the vocabulary size."""

    def __init__(self, texts: pa.Array) -> None:
        content, offsets = to_byte_buffer(pc.utf8_lower(texts))
        normalized = binary_array(_SEPARATORS_TO_SPACES.take(content), offsets).view(
            pa.large_string()
        )
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
        encoded = word_lists.values.dictionary_encode()
        self._words = encoded.dictionary.cast(pa.string())
        self.numbers = encoded.indices.to_numpy()
        self.bounds = word_lists.offsets.to_numpy()
        self.distinct = len(self._words)

    def ngrams(self, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size, yield the word ids and hashes of all n-grams in the distinct words."""
        padded = pc.binary_join_element_wise("", self._words, "", " ")
        codepoints = np.frombuffer(
            to_byte_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_ids = parent_indices(lengths_to_offsets(pc.utf8_length(padded).to_numpy()))
        hashes = np.zeros(len(codepoints), np.uint64)
        for size in range(1, max(sizes) + 1):
            last_chars = codepoints[size - 1 :]
            hashes = (hashes[: len(last_chars)] + last_chars) * GOLDEN_GAMMA
            if size in sizes:
                valid_starts = np.flatnonzero(
                    word_ids[: len(last_chars)] == word_ids[size - 1 :]
                )
                yield word_ids[valid_starts], (
                    hashes[valid_starts] >> (64 - _FEATURE_BITS)
                ).view(np.int64)


def _sqrt_term_frequencies(
    texts: pa.Array, sizes: tuple[int, ...], features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's square-root term frequencies in CSR form: sorted feature indices, values and row offsets."""
    hash_to_index = np.full(1 << _FEATURE_BITS, -1, np.int32)
    block_results = []
    hash_to_index[features] = np.arange(len(features))
    for block in iter_text_blocks(texts, 4 << 20):
        words, pairs = _EncodedWords(block), []
        for word_ids, hashes in words.ngrams(sizes):
            feature_indices = hash_to_index[hashes]
            pairs.append(
                word_ids[feature_indices >= 0] << _FEATURE_BITS
                | feature_indices[feature_indices >= 0]
            )
        word_ids, feature_indices = np.divmod(
            np.sort(np.concatenate(pairs)), 1 << _FEATURE_BITS
        )
        word_features = list_array(
            feature_indices, np.searchsorted(word_ids, np.arange(words.distinct + 1))
        ).take(words.numbers)
        packed_keys = (
            parent_indices(word_features.offsets.to_numpy()[words.bounds])
            << _FEATURE_BITS
            | word_features.values.to_numpy()
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        rows, feature_indices = np.divmod(packed_keys, 1 << _FEATURE_BITS)
        frequencies = 100 * counts / (np.diff(words.bounds)[rows] + _ADDED_WORDS)
        block_results.append(
            (
                feature_indices,
                np.sqrt(frequencies),
                np.bincount(rows, minlength=len(block)),
            )
        )
    indices, values, lengths = map(np.concatenate, zip(*block_results))
    return indices, values, lengths_to_offsets(lengths)


def _count_ngrams(
    sizes: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-gram occurrences in clean and toxic texts, deduplicating words within each text."""
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.int32)
    for batch in batches:
        words = _EncodedWords(batch["text"])
        doc_word_keys, _ = np.unique(
            parent_indices(words.bounds) * words.distinct + words.numbers,
            return_counts=True,
        )
        rows, word_ids = np.divmod(doc_word_keys, words.distinct)
        is_toxic = np.asarray(batch["label"])[rows]
        doc_freqs = [
            np.bincount(word_ids[is_toxic == label], minlength=words.distinct).astype(
                np.int32
            )
            for label in (0, 1)
        ]
        for ngram_word_ids, hashes in words.ngrams(sizes):
            for label in (0, 1):
                np.add.at(counts[label], hashes, doc_freqs[label][ngram_word_ids])
    seen = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        {"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _log_count_ratios(
    scratch: ScratchTables, sample: DataFrame, config: ToxicityTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by absolute z-score and their log-count ratios, sorted by feature hash."""
    counts = sample.mapInArrow(
        partial(_count_ngrams, config.sizes), "feature long, clean int, toxic int"
    )
    smoothed = (
        (F.sum(label) + config.smoothing).alias(label) for label in ("clean", "toxic")
    )
    counts = scratch.store(counts.groupBy("feature").agg(*smoothed))
    clean_total, toxic_total = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    ratios = counts.withColumn(
        "ratio", log(col("toxic") / toxic_total) - log(col("clean") / clean_total)
    )
    top_features = ratios.orderBy(
        expr("abs(ratio) / sqrt(1 / toxic + 1 / clean)").desc(), "feature"
    ).limit(config.features)
    top_features = top_features.select("feature", "ratio").toArrow().sort_by("feature")
    return top_features["feature"].to_numpy(), top_features["ratio"].to_numpy()


def _build_feature_vectors(
    sizes: tuple[int, ...],
    features: np.ndarray,
    ratios: np.ndarray,
    vector: pa.StructType,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with each text's label and its scaled features as a Spark ML sparse vector."""
    for batch in batches:
        indices, values, offsets = _sqrt_term_frequencies(
            batch["text"], sizes, features
        )
        is_dense = np.zeros(len(batch), np.int8)
        size = np.full(len(batch), len(features))
        fields = [
            is_dense,
            size,
            list_array(indices, offsets),
            list_array(values * ratios[indices], offsets),
        ]
        vectors = pa.StructArray.from_arrays(fields, names=vector.names).cast(vector)
        yield pa.record_batch(
            {"label": batch["label"].cast("double"), "features": vectors}
        )

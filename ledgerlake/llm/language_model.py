"""Score documents with a hierarchical Pitman-Yor language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words following it.
Each table sends a customer to a shared parent restaurant with a uniform base distribution. Gibbs sweeps resample
the seating arrangement, and a token's probability is averaged over the samples taken after burn-in.

The model grows with the corpus, so it stays distributed. Words are partitioned into *bands*, and the bigrams of
one context band and one word band form a *tile*. This spreads a frequent word over a whole row and column of
tiles. In each sweep, every tile resamples its bigrams' table counts, then every band aggregates them and resamples
its words in the parent restaurant. Only the compact ids of the `CODED_WORDS` most frequent words are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    nullif,
    sequence,
)

from ledgerlake.llm.arrays import (
    mix64,
    parent_indices,
    dense_rank_values,
    run_offsets,
    sums,
)
from ledgerlake.llm.parcels import (
    Message,
    MessageRouter,
    concat_payloads,
    filter_by_kind,
    opened,
    make_message,
    process_messages,
    relay_messages,
    emit_messages,
    deserialize_columns,
)
from ledgerlake.llm.runtime import (
    ScratchTables,
    nested_literal,
    prepare_session,
    materialize_to_scratch,
    select_texts,
)
from ledgerlake.llm.seating import RestaurantParams
from ledgerlake.llm.words import word_hashes
from ledgerlake.operators.joins import union_all

CODED_WORDS = 1 << 19

# End-of-document token, also used as the context of a document's first word.
_END_TOKEN = 0
_NULL_ID = -(1 << 63)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Log probabilities are rounded to this many fractional bits so their sums compress well and are order-independent.
_BASELINE_PLACES, _MODEL_PLACES = 36, 20


@dataclass(frozen=True)
class PitmanYorConfig:
    """Configuration for the model and its Gibbs sampler.

    Attributes:
        context: Parameters of the per-context restaurants.
        parent: Parameters of the shared parent restaurant.
        burn_in: Number of initial sweeps to discard.
        samples: Number of sweeps after burn-in whose predictions are averaged.
        seed: Random seed. The same seed, corpus and settings give the same scores.
        smoothing: Pseudocount added to every token's count in the unigram baseline.
        tile_tokens: Average number of tokens per tile, which bounds memory per task.
    """

    context: RestaurantParams = RestaurantParams(discount=0.85, strength=10.0)
    parent: RestaurantParams = RestaurantParams(discount=0.6, strength=10.0)
    burn_in: int = 5
    samples: int = 3
    seed: int = 0
    smoothing: float = 0.1
    tile_tokens: int = 2_500_000

    def __post_init__(self) -> None:
        if self.burn_in < 1 or self.samples < 1:
            raise ValueError(
                "The sampler needs one sweep to discard and one to keep, at least"
            )


class _CorpusStats(NamedTuple):
    """Training set size, number of bands, and the broadcast index of frequent words."""

    train_tokens: int
    train_words: int
    bands: int
    coded_words: Broadcast

    @property
    def tiles(self) -> int:
        return self.bands**2


class _ParentTotals(NamedTuple):
    """Totals for the parent restaurant after a sweep. `weight` is the sum of the sampled word weights."""

    customers: float
    tables: float
    weight: float


def score_documents(
    docs: DataFrame, is_training: Column, model: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train on the documents where `is_training` is true, then score all documents.

    Text is split on ASCII whitespace with A-Z lowercased, each token is identified by a 63-bit hash, and one end
    token is appended. An empty or null text yields only the end token. The result has one row per `doc_id`: rows
    with the same id, or with a null id, are summed.

    Returns:
        `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (of the whole corpus),
        `base_score` (log10 probability under additively smoothed token counts), `score` (log10 probability
        under the model) and `perplexity`.
    """
    prepare_session(docs.sparkSession)
    texts = select_texts(docs, coalesce(is_training, lit(False)).alias("training"))
    texts = texts.withColumn("doc_id", coalesce("doc_id", lit(_NULL_ID)))
    corpus = _compute_corpus_stats(texts, model)
    with ScratchTables() as scratch:
        router = MessageRouter(corpus.tiles)
        counts = router.forwarded(
            emit_messages(texts, partial(_emit_bigram_counts, corpus, router))
        )
        tiles = scratch.store(
            relay_messages(counts, partial(_build_tile, corpus, model))
        )
        bands = scratch.store(
            relay_messages(filter_by_kind(tiles, "contexts", "dishes"), _build_band)
        )
        sweeps, totals = _run_sweeps(scratch, tiles, bands, corpus, model)

        seatings = [
            filter_by_kind(sweep, "seating") for sweep in sweeps[model.burn_in :]
        ]
        word_stats = relay_messages(
            union_all([bands, filter_by_kind(tiles, "contexts", "dishes"), *seatings]),
            _emit_word_stats,
        )
        draws = [
            filter_by_kind(sweep, "openness", "weights")
            for sweep in sweeps[model.burn_in - 1 : -1]
        ]
        # Mitigate skew: replicate tiles with hot bigrams and distribute the documents across the replicas.
        copies = {
            row.destination: int(deserialize_columns(row.payload)[0][0])
            for row in filter_by_kind(tiles, "copies").collect()
        }
        model_state = _replicate_to_tiles(
            union_all([filter_by_kind(tiles, "pairs", "crowded"), word_stats, *draws]),
            copies,
            corpus.tiles,
        )
        router = MessageRouter(corpus.tiles * max(copies.values(), default=1))
        doc_bigrams = router.forwarded(
            emit_messages(
                texts, partial(_emit_document_bigrams, corpus, copies, router)
            )
        )
        doc_router = MessageRouter(corpus.tiles)
        partial_scores = doc_router.forwarded(
            relay_messages(
                model_state.unionByName(doc_bigrams),
                partial(_score_tile, corpus, model, totals, doc_router),
            )
        )
        scores = materialize_to_scratch(
            process_messages(partial_scores, _aggregate_scores, _SCORES_SCHEMA)
        )
    return scores.select(
        nullif("doc_id", lit(_NULL_ID)).alias("doc_id"),
        "n_tokens",
        "n_known",
        lit(corpus.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes (negative except for the end token) and each token's row index."""
    hashes, offsets = word_hashes(texts)
    tokens = np.insert((hashes | (1 << 63)).view(np.int64), offsets[1:], _END_TOKEN)
    return tokens, parent_indices(offsets + np.arange(len(offsets)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, row_idx = _tokens(batch["text"])
        word_idx, words = pd.factorize(tokens)
        train_counts = np.bincount(
            word_idx[np.asarray(batch["training"])[row_idx]], minlength=len(words)
        )
        yield pa.record_batch(
            {"word": words, "uses": np.bincount(word_idx), "in_training": train_counts}
        )


def _compute_corpus_stats(texts: DataFrame, model: PitmanYorConfig) -> _CorpusStats:
    """Count words and assign compact ids to the most frequent ones to reduce the bigram shuffle size."""
    counts = texts.mapInArrow(
        _count_words, "word long, uses long, in_training long"
    ).groupBy("word")
    with ScratchTables() as scratch:
        words = scratch.store(
            counts.agg(
                F.sum("uses").alias("uses"), F.sum("in_training").alias("in_training")
            )
        )
        histogram = words.groupBy(expr("floor(log2(uses)) AS octave")).agg(
            count("*").alias("words"),
            F.sum("uses").alias("tokens"),
            F.sum("in_training").alias("train_tokens"),
            expr("count_if(in_training > 0) AS train_words"),
        )
        histogram = (
            histogram.toArrow().to_pandas().sort_values("octave", ascending=False)
        )
        top_bins = histogram.octave[histogram.words.cumsum() <= CODED_WORDS].tolist()
        frequent_words = (
            words.where(floor(log2("uses")).isin(top_bins))
            .select("word", "uses")
            .toArrow()
        )
    ranked_words = frequent_words.sort_by(
        [("uses", "descending"), ("word", "ascending")]
    )["word"].to_numpy()
    return _CorpusStats(
        train_tokens=int(histogram.train_tokens.sum()),
        train_words=int(histogram.train_words.sum()),
        bands=max(1, math.ceil(math.sqrt(histogram.tokens.sum() / model.tile_tokens))),
        coded_words=texts.sparkSession.sparkContext.broadcast(pd.Index(ranked_words)),
    )


def _count_bigrams_by_row(
    corpus: _CorpusStats, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct `(context, word, row)` triples, their counts, and the offsets of each bigram's rows."""
    tokens, row_idx = _tokens(texts)
    word_idx, unique_tokens = pd.factorize(tokens)
    vocab_idx = corpus.coded_words.value.get_indexer(unique_tokens)
    word_ids, ranks = dense_rank_values(
        np.where(vocab_idx >= 0, _END_TOKEN + 1 + vocab_idx, unique_tokens)
    )
    word_idx = ranks[word_idx]
    shape = (len(word_ids), len(word_ids), len(texts))
    keys, counts = np.unique(
        np.ravel_multi_index((np.roll(word_idx, 1), word_idx, row_idx), shape),
        return_counts=True,
    )
    bigrams = keys // len(texts)
    contexts = bigrams // len(word_ids)
    return (
        word_ids[contexts],
        word_ids[bigrams - contexts * len(word_ids)],
        keys - bigrams * len(texts),
        counts,
        run_offsets(bigrams),
    )


def _tile_index(
    corpus: _CorpusStats, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    return contexts % corpus.bands * corpus.bands + words % corpus.bands


def _emit_bigram_counts(
    corpus: _CorpusStats, route: MessageRouter, sender: int, batch: pa.RecordBatch
) -> Iterator[Message]:
    """Emit each distinct bigram in a batch with its training count and the number of rows containing it."""
    contexts, words, row_idx, counts, offsets = _count_bigrams_by_row(
        corpus, batch["text"]
    )
    contexts = contexts[offsets[:-1]]
    words = words[offsets[:-1]]
    train_counts = sums(
        counts * np.asarray(batch["training"])[row_idx], offsets
    ).astype(np.int32)
    doc_freqs = np.diff(offsets).astype(np.int32)
    return route.scatter(
        "counts",
        _tile_index(corpus, contexts, words),
        sender,
        contexts,
        words,
        train_counts,
        doc_freqs,
    )


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray | None, size: int
) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _build_tile(
    corpus: _CorpusStats, model: PitmanYorConfig, tile: int, parcels: pa.Table
) -> Iterator[Message]:
    """Merge a tile's counts and send its two bands their customer and table counts, assuming one table per bigram."""
    contexts, words, counts, doc_freqs = concat_payloads(parcels, "counts")
    (contexts, context_idx), (words, word_idx) = dense_rank_values(
        contexts
    ), dense_rank_values(words)
    keys = (context_idx * len(words) + word_idx)[counts > 0]
    counts = counts[counts > 0]
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    (context_idx, word_idx), counts = np.divmod(
        keys[order[offsets[:-1]]], len(words)
    ), sums(counts[order], offsets)
    yield make_message(
        "pairs",
        tile,
        tile,
        contexts,
        words,
        context_idx.astype(np.int32),
        word_idx.astype(np.int32),
        counts,
    )

    # A bigram seen once always has exactly one table, so only repeated bigrams need resampling.
    is_repeated = counts > 1
    repeated_bigrams = (
        *dense_rank_values(contexts[context_idx[is_repeated]]),
        *dense_rank_values(words[word_idx[is_repeated]]),
    )
    yield make_message("crowded", tile, tile, *repeated_bigrams, counts[is_repeated])
    context_band, word_band = divmod(tile, corpus.bands)
    for kind, band, word_ids, indices in (
        ("contexts", context_band, contexts, context_idx),
        ("dishes", word_band, words, word_idx),
    ):
        yield make_message(
            kind,
            band,
            tile,
            word_ids,
            _sum_by_index(indices, counts, len(word_ids)),
            _sum_by_index(indices, None, len(word_ids)),
        )
    if (num_replicas := doc_freqs.sum() // model.tile_tokens) > 1:
        yield make_message("copies", tile, tile, np.array([num_replicas]))


def _build_band(band: int, parcels: pa.Table) -> Iterator[Message]:
    """Emit a band's words with their customer and minimum table counts, first as contexts, then as predicted words."""
    payloads_by_kind = [list(opened(parcels, kind)) for kind in ("contexts", "dishes")]
    words, _ = dense_rank_values(
        np.concatenate(
            [arrays[0] for payloads in payloads_by_kind for _, arrays in payloads]
        )
    )
    totals = np.zeros((2, 2, len(words)), np.int64)
    for payloads, kind_totals in zip(payloads_by_kind, totals):
        for _, (word_ids, *counts) in payloads:
            kind_totals[:, np.searchsorted(words, word_ids)] += counts
    yield make_message("words", band, band, words, *totals.reshape(4, -1))


def _run_sweeps(
    scratch: ScratchTables,
    tiles: DataFrame,
    bands: DataFrame,
    corpus: _CorpusStats,
    model: PitmanYorConfig,
) -> tuple[list[DataFrame], list[_ParentTotals]]:
    """Return each Gibbs sweep's materialized output, and the parent totals initially and after each sweep."""
    sweeps = []
    totals = [_ParentTotals(corpus.train_words, corpus.train_words, 1.0)]
    for sweep in range(model.burn_in + model.samples):
        draws = [
            filter_by_kind(previous, "openness", "weights") for previous in sweeps[-1:]
        ]
        tile_inputs = union_all([filter_by_kind(tiles, "crowded"), *draws])
        band_inputs = relay_messages(
            tile_inputs, partial(_sweep_tile, corpus, model, sweep, totals[-1])
        ).unionByName(bands)
        sweeps.append(
            scratch.store(
                relay_messages(
                    band_inputs, partial(_sweep_band, corpus, model, sweep, totals[-1])
                )
            )
        )
        band_totals = (
            deserialize_columns(row.payload)[0]
            for row in sorted(filter_by_kind(sweeps[-1], "totals").collect())
        )
        totals.append(_ParentTotals(*sum(band_totals, np.zeros(3))))
    return sweeps, totals


def _sample_tile_tables(
    model: PitmanYorConfig,
    sweep: int,
    parent: _ParentTotals,
    tile: int,
    parcels: pa.Table,
) -> np.ndarray:
    """Sample table counts for a tile's repeated bigrams. The draw is seeded, so it is recomputed rather than stored."""
    _, context_idx, _, word_idx, customers = concat_payloads(parcels, "crowded")
    if not sweep:
        return np.ceil(customers**model.context.discount).astype(np.int64)
    (context_factors,), (weights,) = (
        dict(opened(parcels, kind))[sweep - 1] for kind in ("openness", "weights")
    )
    new_table_weight = (
        context_factors[context_idx].astype(np.float64)
        * weights[word_idx]
        / parent.weight
    )
    return model.context.draw_tables(
        customers, new_table_weight, np.random.default_rng([model.seed, sweep, 1, tile])
    )


def _sweep_tile(
    corpus: _CorpusStats,
    model: PitmanYorConfig,
    sweep: int,
    parent: _ParentTotals,
    tile: int,
    parcels: pa.Table,
) -> Iterator[Message]:
    """Resample a tile and send its two bands the table counts in excess of one per bigram."""
    contexts, context_idx, words, word_idx, _ = concat_payloads(parcels, "crowded")
    extra_tables = _sample_tile_tables(model, sweep, parent, tile, parcels) - 1
    yield make_message(
        "context tables",
        tile // corpus.bands,
        tile,
        contexts,
        _sum_by_index(context_idx, extra_tables, len(contexts)),
    )
    yield make_message(
        "dish tables",
        tile % corpus.bands,
        tile,
        words,
        _sum_by_index(word_idx, extra_tables, len(words)),
    )


def _sweep_band(
    corpus: _CorpusStats,
    model: PitmanYorConfig,
    sweep: int,
    parent: _ParentTotals,
    band: int,
    parcels: pa.Table,
) -> Iterator[Message]:
    """Resample a band's parent table counts, and sample the auxiliary variables its tiles need for the next sweep."""
    words, _, context_tables, _, parent_customers = concat_payloads(parcels, "words")
    requests = []
    for kind, reply_kind, tables in (
        ("context tables", "openness", context_tables),
        ("dish tables", "weights", parent_customers),
    ):
        for tile, (word_ids, extra_tables) in opened(parcels, kind):
            word_idx = np.searchsorted(words, word_ids)
            tables[word_idx] += extra_tables
            requests.append((reply_kind, tile, word_idx))

    shared_rng, band_rng = (
        np.random.default_rng([model.seed, sweep, *stream])
        for stream in ([2], [3, band])
    )
    new_table_weight = model.parent.draw_openness(parent.tables, shared_rng) / (
        corpus.train_words + 1
    )
    parent_tables = model.parent.draw_tables(
        parent_customers, np.full(len(words), new_table_weight), band_rng
    )
    # Once normalized, these are a Dirichlet sample of the parent distribution given its seating arrangement.
    weights = band_rng.standard_gamma(
        parent_customers - model.parent.discount * parent_tables + new_table_weight
    )
    draws = {
        "openness": model.context.draw_openness(context_tables, band_rng),
        "weights": weights,
    }
    for reply_kind, tile, word_idx in requests:
        yield make_message(
            reply_kind, tile, sweep, draws[reply_kind][word_idx].astype(np.float32)
        )
    total_weight = weights[parent_customers > 0].sum() + new_table_weight / corpus.bands
    yield make_message(
        "totals",
        band,
        sweep,
        np.array([parent_customers.sum(), parent_tables.sum(), total_weight]),
    )
    if sweep >= model.burn_in:
        yield make_message(
            "seating", band, sweep, context_tables, parent_customers, parent_tables
        )


def _emit_word_stats(band: int, parcels: pa.Table) -> Iterator[Message]:
    """Send each tile its word counts, followed by those words' seating counts from each sweep after burn-in."""
    words, customers, _, counts, _ = concat_payloads(parcels, "words")
    context_tables, parent_customers, parent_tables = zip(
        *(arrays for _, arrays in opened(parcels, "seating"))
    )
    stats_by_kind = {
        "contexts": (customers, *context_tables),
        "dishes": (counts, *parent_customers, *parent_tables),
    }
    for kind, columns in stats_by_kind.items():
        for tile, (word_ids, *_) in opened(parcels, kind):
            word_idx = np.searchsorted(words, word_ids)
            yield make_message(
                kind, tile, band, *(column[word_idx] for column in columns)
            )


def _replicate_to_tiles(
    parcels: DataFrame, copies: dict[int, int], num_tiles: int
) -> DataFrame:
    num_replicas = coalesce(
        nested_literal(copies, "map<string, long>")[col("destination").cast("string")],
        lit(1),
    )
    last_destination = col("destination") + (num_replicas - 1) * num_tiles
    return parcels.withColumn(
        "destination",
        explode(sequence("destination", last_destination, lit(num_tiles))),
    )


def _emit_document_bigrams(
    corpus: _CorpusStats,
    copies: dict[int, int],
    route: MessageRouter,
    sender: int,
    batch: pa.RecordBatch,
) -> Iterator[Message]:
    """Send each document's distinct bigrams and their counts to one replica of the corresponding tile."""
    contexts, words, row_idx, counts, _ = _count_bigrams_by_row(corpus, batch["text"])
    tiles = _tile_index(corpus, contexts, words)
    doc_ids = batch["doc_id"].to_numpy()
    num_replicas = np.array([*copies.values(), 1])[
        pd.Index(list(copies), dtype=np.int64).get_indexer(tiles)
    ]
    replica = mix64(doc_ids.view(np.uint64)).view(np.int64)[row_idx] % num_replicas
    return route.scatter(
        "uses",
        tiles + replica * corpus.tiles,
        sender,
        contexts,
        words,
        doc_ids[row_idx],
        counts.astype("i4"),
    )


def _score_tile(
    corpus: _CorpusStats,
    model: PitmanYorConfig,
    totals: list[_ParentTotals],
    home: MessageRouter,
    destination: int,
    parcels: pa.Table,
) -> Iterator[Message]:
    """Emit each document's partial token counts and scores for the bigrams in a tile."""
    contexts, words, train_context_idx, train_word_idx, bigram_customers = (
        concat_payloads(parcels, "pairs")
    )
    customers, *context_tables = concat_payloads(parcels, "contexts")
    counts, *parent_stats = concat_payloads(parcels, "dishes")
    # The last entry is a sentinel for all bigrams not seen in training.
    keys = np.append(
        train_context_idx.astype(np.int64) * len(words) + train_word_idx,
        np.iinfo(np.int64).max,
    )
    bigram_customers = np.append(bigram_customers, 0)
    vocab_size = corpus.train_words + 1
    baseline = _quantized_log10(
        (counts + model.smoothing)
        / (corpus.train_tokens + model.smoothing * vocab_size),
        _BASELINE_PLACES,
    )

    seatings = []
    for sample, sweep in enumerate(range(model.burn_in, model.burn_in + model.samples)):
        bigram_tables = np.minimum(bigram_customers, 1)
        bigram_tables[bigram_customers > 1] = _sample_tile_tables(
            model, sweep, totals[sweep], destination % corpus.tiles, parcels
        )
        parent_counts = parent_stats[sample :: model.samples]
        parent = totals[sweep + 1]
        parent_probs = model.parent.predict(
            *parent_counts, parent.customers, parent.tables, 1 / vocab_size
        )
        seatings.append((bigram_tables, context_tables[sample], parent_probs))

    contexts = pd.Index(contexts)
    words = pd.Index(words)
    partial_scores = []
    for _, (context, word, doc_ids, occurrences) in opened(parcels, "uses"):
        context_idx, word_idx = contexts.get_indexer(context), words.get_indexer(word)
        bigram_idx = np.searchsorted(keys, key := context_idx * len(words) + word_idx)
        bigram_idx[keys[bigram_idx] != key] = -1
        probability = sum(
            model.context.predict(
                bigram_customers[bigram_idx],
                tables[bigram_idx],
                customers[context_idx],
                total_tables[context_idx],
                parent_probs[word_idx],
            )
            for tables, total_tables, parent_probs in seatings
        )
        doc_idx, doc_ids = pd.factorize(doc_ids)
        terms = (
            1,
            counts[word_idx] == 0,
            baseline[word_idx],
            _quantized_log10(probability / len(seatings), _MODEL_PLACES),
        )
        partial_scores.append(
            [doc_ids, *(np.bincount(doc_idx, occurrences * term) for term in terms)]
        )
    if partial_scores:
        doc_ids, num_tokens, num_unknown, *log_probs = map(
            np.concatenate, zip(*partial_scores)
        )
        columns = (
            doc_ids,
            num_tokens.astype(np.int64),
            num_unknown.astype(np.int64),
            *log_probs,
        )
        yield from home.scatter(
            "sums",
            mix64(doc_ids.view(np.uint64)) % home.destinations,
            destination,
            *columns,
        )


def _quantized_log10(probabilities: np.ndarray, fractional_bits: int) -> np.ndarray:
    return (
        np.rint(np.log10(probabilities) * 2.0**fractional_bits) / 2.0**fractional_bits
    )


def _aggregate_scores(_: int, parcels: pa.Table) -> pa.Table:
    doc_ids, *columns = concat_payloads(parcels, "sums")
    doc_idx, doc_ids = pd.factorize(doc_ids)
    num_tokens, num_unknown, base_score, score = (
        np.bincount(doc_idx, column) for column in columns
    )
    counts = {
        "n_tokens": num_tokens.astype(np.int64),
        "n_known": (num_tokens - num_unknown).astype(np.int64),
    }
    return pa.table(
        {"doc_id": doc_ids, **counts, "base_score": base_score, "score": score}
    )

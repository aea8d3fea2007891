from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.llm import language_model, parcels, queries
from ledgerlake.llm.language_model import PitmanYorConfig, score_documents
from ledgerlake.llm.seating import RestaurantParams, log_stirling
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

FAST_SAMPLER_SETTINGS = {"burn_in": 1, "samples": 2}


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize(
    ("customers", "pull"),
    [(2, 0.3), (9, 2), (128, 30), (400, 0.5), (400, 40), (400, 900)],
)
def test_sampled_table_counts_follow_conditional_distribution(customers, pull):
    table_counts = np.arange(1, customers + 1)
    log_weights = log_stirling(0.8, 400)[
        customers, table_counts
    ] + table_counts * math.log(pull)
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(table_counts, weights=weights)
    std = np.average((table_counts - mean) ** 2, weights=weights) ** 0.5
    sampler_args = np.full(20_000, customers), np.full(20_000, pull)
    samples = RestaurantParams(0.8, 1.0).draw_tables(
        *sampler_args, np.random.default_rng(1)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(std, rel=0.05)


def test_counts_and_baseline_match_reference_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CODED_WORDS", 50)
    monkeypatch.setattr(parcels, "FAN_OUT", 5)
    rows = [
        (n, generate_text(n, n % 50) + " Of the" * 3) for n in range(200)
    ] + EDGE_CASE_ROWS
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id is not None and doc_id % 10
        for token in tokens(text)
    )
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [counts[token] for token in tokens(text)]

    config = PitmanYorConfig(tile_tokens=8000, **FAST_SAMPLER_SETTINGS)
    scores = score_documents(
        make_documents_df(spark, rows), col("doc_id") % 10 != 0, config
    ).collect()
    assert len(scores) == len(expected)
    for row in scores:
        token_freqs = expected[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_freqs),
            np.count_nonzero(token_freqs),
            counts.total(),
        )
        baseline = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_freqs
        )
        assert row.base_score == pytest.approx(baseline, rel=1e-10)
        assert (
            row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
            and row.score < 0
        )


def compute_posterior_means(texts, config):
    """Compute the exact posterior mean of each bigram probability by enumerating all CRP seating arrangements."""
    bigrams = Counter(
        bigram for text in texts for bigram in itertools.pairwise([None, *tokens(text)])
    )
    vocab = list({word for _, word in bigrams})

    def compute_seating_weight(params, customers, tables):
        new_table_factor = math.prod(
            params.strength + params.discount * n for n in range(sum(tables))
        )
        stirling_factor = math.exp(
            sum(
                log_stirling(params.discount)[seating]
                for seating in zip(customers, tables)
            )
        )
        return (
            new_table_factor
            * stirling_factor
            / math.prod(params.strength + n for n in range(sum(customers)))
        )

    weighted_sums, total_weight = Counter(), 0.0
    for seating in itertools.product(
        *(range(1, count + 1) for count in bigrams.values())
    ):
        tables = Counter(dict(zip(bigrams, seating)))
        context_counts = {
            u: [
                (bigrams[bigram], tables[bigram])
                for bigram in bigrams
                if bigram[0] == u
            ]
            for u in vocab
        }
        context_weight = math.prod(
            compute_seating_weight(config.context, *zip(*counts))
            for counts in context_counts.values()
        )
        parent_customers = [sum(tables[u, word] for u in vocab) for word in vocab]
        for parent_tables in itertools.product(
            *(range(1, count + 1) for count in parent_customers)
        ):
            weight = (
                context_weight
                * compute_seating_weight(config.parent, parent_customers, parent_tables)
                / (len(vocab) + 1) ** sum(parent_tables)
            )
            total_weight += weight
            for u, (word, *parent_counts) in itertools.product(
                vocab, zip(vocab, parent_customers, parent_tables)
            ):
                parent_prob = config.parent.predict(
                    *parent_counts,
                    sum(parent_customers),
                    sum(parent_tables),
                    1 / (len(vocab) + 1),
                )
                context_totals = map(sum, zip(*context_counts[u]))
                weighted_sums[u, word] += weight * config.context.predict(
                    bigrams[u, word], tables[u, word], *context_totals, parent_prob
                )
    return {
        bigram: weighted_sum / total_weight
        for bigram, weighted_sum in weighted_sums.items()
    }


def test_averaged_predictions_approximate_exact_posterior(spark):
    train_texts = ["a b a b a b", "a b c", "a b"]
    held_out_texts = ["c a", "b b", "a c c"]
    config = PitmanYorConfig(
        RestaurantParams(0.5, 1.0),
        RestaurantParams(0.4, 2.0),
        burn_in=2,
        samples=12,
        tile_tokens=2,
    )
    exact_probs = compute_posterior_means(train_texts, config)
    texts = train_texts + held_out_texts
    for row in score_documents(
        make_documents_df(spark, enumerate(texts)), col("doc_id") < 3, config
    ).collect():
        expected = sum(
            math.log10(exact_probs[bigram])
            for bigram in itertools.pairwise([None, *tokens(texts[row.doc_id])])
        )
        assert row.score == pytest.approx(expected, abs=0.04 * row.n_tokens)


def test_context_lowers_held_out_perplexity(spark):
    def generate_cyclic_text(start):
        return " ".join(f"w{(start + step) % 40}" for step in range(30))

    rows = [
        *((n, generate_cyclic_text(n)) for n in range(100)),
        (100, generate_cyclic_text(7)),
        (101, " ".join(reversed(generate_cyclic_text(7).split()))),
    ]
    scores_df = score_documents(
        make_documents_df(spark, rows),
        col("doc_id") < 100,
        PitmanYorConfig(**FAST_SAMPLER_SETTINGS),
    )
    ordered_doc, reversed_doc = (
        scores_df.where("doc_id >= 100").orderBy("doc_id").collect()
    )
    assert ordered_doc.base_score == pytest.approx(reversed_doc.base_score)
    assert (
        reversed_doc.score < ordered_doc.base_score < ordered_doc.score
        and ordered_doc.perplexity < 3
    )


def test_handles_empty_input_or_training_set(spark):
    assert (
        score_documents(
            make_documents_df(spark, []),
            lit(True),
            PitmanYorConfig(**FAST_SAMPLER_SETTINGS),
        ).collect()
        == []
    )
    (row,) = score_documents(
        make_documents_df(spark, [(1, "a b")]),
        lit(None),
        PitmanYorConfig(**FAST_SAMPLER_SETTINGS),
    ).collect()
    assert tuple(row) == (1, 3, 0, 0, 0.0, 0.0, 1.0)


def test_model_outperforms_baseline_on_held_out_documents(spark, data_root):
    scores_df = queries.score_with_language_model(spark, str(data_root / "sf0.01"))
    model_score, baseline_score = (
        scores_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert baseline_score < model_score < 0

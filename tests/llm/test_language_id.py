from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from ledgerlake.llm import queries
from ledgerlake.llm.language_id import fit_language_models
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    join_query_to_source,
    make_documents_df,
    generate_text,
)

CONTEXT_ORDER = 3
TRAINING_TEXTS = {
    "even": [generate_text(n, 30) for n in range(10)],
    "odd": [generate_text(n, 30, "sch ung ka ü ei") for n in range(10)],
}


def get_context_byte_pairs(text):
    padded = (None,) * CONTEXT_ORDER + tuple(text.encode())
    return [
        (padded[i - CONTEXT_ORDER : i], padded[i])
        for i in range(CONTEXT_ORDER, len(padded))
    ]


def compute_code_length(train_texts, text):
    """Compute the reference PPM code length in bits, byte by byte, with escapes and exclusions."""
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for example in train_texts for pair in get_context_byte_pairs(example)
    ):
        for backoff in range(CONTEXT_ORDER + 1):
            context_counts[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[context[backoff:]] for backoff in range(CONTEXT_ORDER + 1)),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (2 * n + parity, text)
        for parity, texts in enumerate(TRAINING_TEXTS.values())
        for n, text in enumerate(texts)
    ]
    lang = expr("CASE doc_id % 2 WHEN 0 THEN 'even' WHEN 1 THEN 'odd' END")
    return fit_language_models(
        make_documents_df(spark, [*rows, rows[0], (40, None), (None, "unlabelled")]),
        lang,
        CONTEXT_ORDER,
    )


def test_code_lengths_match_reference_ppm(models):
    texts = [
        generate_text(99, 50),
        "",
        "k",
        "ka",
        "sch ungü\x00 漢字 zzz",
        generate_text(98, 20, "sch ung lo x"),
    ]
    expected = [
        [
            compute_code_length(train_texts, text)
            for train_texts in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    assert models.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), rel=1e-12
    )


@pytest.mark.parametrize("context", [b"", b"ka", b"ren ta", b"zzk", b"zzz"])
def test_next_byte_probabilities_sum_to_one(models, context):
    bits = models.code_lengths(
        pa.array([context, *(context + bytes([byte]) for byte in range(256))])
    )
    assert np.exp2(bits[0] - bits[1:]).sum(axis=0) == pytest.approx(1)


def test_drops_texts_without_letters_or_in_unknown_language(spark, models):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "совсем другой язык")])
    predictions = {row.doc_id: row for row in models.with_languages(docs_df).collect()}
    undetermined_ids = {
        doc_id
        for doc_id, row in predictions.items()
        if (row.lang_pred, row.score) == ("und", 0.0)
    }
    assert undetermined_ids == {-5, 1001, 1002, 1004}
    assert (
        predictions[1005].lang_pred == predictions[None].lang_pred == "even"
        and predictions[1].score < 0.01
    )
    identified_df = models.keep_identified(docs_df)
    id_counts = Counter(row.doc_id for row in identified_df.collect())
    assert identified_df.dtypes == docs_df.dtypes and id_counts >= Counter(
        [1005, 1007, 1007, 1008, None]
    )
    assert not id_counts.keys() & {*undetermined_ids, 1}


def test_empty_training_set_predicts_undetermined(spark, models):
    empty_models = fit_language_models(make_documents_df(spark, []), lit("en"))
    assert {
        row.lang_pred
        for row in empty_models.with_languages(
            make_documents_df(spark, EDGE_CASE_ROWS)
        ).collect()
    } == {"und"}
    assert models.with_languages(make_documents_df(spark, [])).collect() == []


def test_held_out_accuracy_meets_threshold(spark, data_root):
    predictions_df = join_query_to_source(
        "documents", queries.languages, spark, data_root / "sf0.01"
    ).where("held_out")
    assert predictions_df.agg(expr("avg(int(lang = lang_pred))")).first()[0] >= 0.98

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm import queries
from ledgerlake.llm.fragments import resolve_vocabulary_path
from ledgerlake.llm.token_counts import (
    prefix_counter,
    token_count,
    tokens_in_prefix,
    truncate_to_tokens,
    with_prefix_counts,
)
from tests.llm.corpora import EDGE_CASE_ROWS, join_query_to_source, make_documents_df

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.=-1aeé▁漢́\x00🧪",
    "   ",
    " " * 17,
    "ing",
    "the",
    "tion",
    "====",
    "<s>",
    "</s>",
    "<0x0A>",
    "при",
]


@pytest.fixture(scope="module")
def model_file():
    return resolve_vocabulary_path(queries.COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def count(model_file):
    tokenizer = SentencePieceProcessor(model_file=str(model_file))
    return lambda text: len(tokenizer.encode(text or ""))


def test_prefix_counts_match_sentencepiece(model_file, count):
    rng = random.Random(1)
    for _ in range(3):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(20)))
            for _ in range(400)
        ] + ["a" * 200, " " * 200]
        expected = [
            [count(text[:length]) for length in range(len(text) + 1)] for text in texts
        ]
        assert (
            prefix_counter(model_file.read_bytes())(pa.array(texts)).to_pylist()
            == expected
        )


def test_counts_and_truncates_using_stored_prefix_counts(spark, model_file, count):
    counts_df = with_prefix_counts(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, "an internationalization of it")]
        ),
        model_file,
    )
    results = counts_df.select(
        "text", token_count(), tokens_in_prefix(lit(9)), truncate_to_tokens(lit(2))
    ).collect()
    assert len(results) == len(EDGE_CASE_ROWS) + 1
    for text, total_tokens, prefix_tokens, truncated in results:
        assert (total_tokens, prefix_tokens) == (count(text), count((text or "")[:9]))
        assert truncated == (
            text and max((text[:n] for n in range(60) if count(text[:n]) <= 2), key=len)
        )


def test_sample_dataset_counts_match_sentencepiece(spark, data_root, count):
    rows = join_query_to_source(
        "documents", queries.token_counts, spark, data_root / "sf0.001"
    ).collect()
    assert any(row.over_limit for row in rows)
    for row in rows:
        assert (row.n_bytes, row.n_tokens) == (len(row.text.encode()), count(row.text))
        assert row.over_limit == (row.n_tokens > 4096)
        assert count(row.text[: row.chars_within_limit]) == min(row.n_tokens, 4096)


def test_empty_input_returns_no_counts(spark, model_file):
    assert with_prefix_counts(make_documents_df(spark, []), model_file).collect() == []

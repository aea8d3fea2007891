from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    with_benchmark_matches,
)
from ledgerlake.llm.hamming import HammingIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    join_query_to_source,
    replace_random_words,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 4), (17, 6), (23, 8)])
def test_hamming_index_matches_brute_force_radius_search(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 1 << 64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, radius + n % 2, replace=False))
        for n in range(300)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius, blocks).near(probes), expected
    )


def tokenize_words(text):
    return re.findall(
        rf"[^\x20\x09-\x0d{re.escape(string.punctuation)}]+", (text or "").lower()
    )


def find_best_window(text, item, config):
    doc_words = tokenize_words(text)
    item_words = tokenize_words(item)
    shingle_size = min(config.shingle_words, len(item_words))

    def count_shingles(words):
        return Counter(zip(*(words[offset:] for offset in range(shingle_size))))

    item_bag = count_shingles(item_words)
    best = (0.0, 0)
    if item_bag.keys() & count_shingles(doc_words).keys():
        for start in range(len(doc_words) - len(item_words) + 1):
            window_bag = count_shingles(doc_words[start : start + len(item_words)])
            best = max(
                best,
                (
                    (item_bag & window_bag).total() / (item_bag | window_bag).total(),
                    -start,
                ),
            )
    return best[0], -best[1]


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(),
        OverlapConfig(2, 0.6, radius=31, index_blocks=16, items_per_pass=5),
    ],
)
def test_benchmark_matches_equal_brute_force_window_search(spark, overlap):
    questions = [
        generate_text(n, 12 + 15 * n, "qu ex am ple ti on") for n in range(8)
    ] + ["Forty two", "ha " * 30 + "ho"]
    items = [*enumerate(questions), (0, questions[0]), (20, None), (21, "?!")]
    texts = [
        *(
            f"{generate_text(n, n)} {question} {generate_text(50 + n, 9 - n)}"
            for n, question in enumerate(questions)
        ),
        *(
            f"{generate_text(n, 9)} {replace_random_words(questions[n % 8], n, 1 + n // 8)}"
            for n in range(32)
        ),
        questions[1].upper().replace(" ", ",\n")
        + f" and {questions[2]} and {questions[2]}",
        questions[3][:150],
        questions[3][150:],
        "ha " * 12 + generate_text(1, 40),
        "ha " * 300,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text in rows:
        windows = (
            (item_id, *find_best_window(text, question, overlap))
            for item_id, question in enumerate(questions)
        )
        expected.append(
            (doc_id, [window for window in windows if window[1] >= overlap.threshold])
        )
    benchmark_df = make_documents_df(spark, items).withColumnRenamed(
        "doc_id", "item_id"
    )
    actual = with_benchmark_matches(
        make_documents_df(spark, rows), benchmark_df, overlap
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.matches))) for row in actual
    ) == to_sorted_tuples(expected)
    assert any(0 < match.similarity < 1 for row in actual for match in row.matches)


def test_matching_normalizes_case_punctuation_and_whitespace_but_keeps_non_ascii_letters(
    spark,
):
    question = "Which élève's name - short or long - isn't here?"
    rows = [
        (1, "She asked: “Which élève’s name—short or long—isn’t here?”"),
        (2, "«" + question.upper().replace(" ", "\N{NO-BREAK SPACE}") + "»…"),
        (3, question.replace("élève", "ölüve")),
    ]
    benchmark_df = make_documents_df(spark, [(1, question)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    assert [
        row.doc_id
        for row in drop_contaminated(
            make_documents_df(spark, rows), benchmark_df
        ).collect()
    ] == [3]


def test_flags_sample_documents_containing_benchmark_items(spark, data_root):
    items = [
        row.text
        for row in queries.read_table(
            spark, str(data_root / "sf0.1"), "benchmark"
        ).collect()
    ]
    for row in join_query_to_source(
        "documents", queries.benchmark_contamination, spark, data_root / "sf0.1"
    ).collect():
        if any(item in row.text for item in items):
            assert row.contaminated
        elif row.contaminated:
            assert (
                max(
                    find_best_window(row.text, item, OverlapConfig())[0]
                    for item in items
                )
                == row.similarity
            )


def test_handles_empty_benchmark_or_corpus(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    empty_df = make_documents_df(spark, [])
    clean_df = drop_contaminated(
        docs_df, empty_df.withColumnRenamed("doc_id", "item_id")
    )
    assert to_sorted_tuples(clean_df.collect()) == to_sorted_tuples(docs_df.collect())
    assert (
        drop_contaminated(
            empty_df, docs_df.withColumnRenamed("doc_id", "item_id")
        ).collect()
        == []
    )

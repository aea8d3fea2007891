from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import parcels, repeated_spans
from ledgerlake.llm.queries import read_table
from ledgerlake.llm.repeated_spans import remove_repeated_spans
from ledgerlake.llm.suffix_array import suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)


def test_suffix_array_matches_naive_sort():
    rng = random.Random(1)
    for size in [*range(40), 500, 501, 502]:
        for alphabet in ([1], [1, 2], range(1, 257), [1, 3_000_000]):
            text = rng.choices(alphabet, k=size)
            assert suffix_array(np.array(text)).tolist() == sorted(
                range(size), key=lambda start: text[start:]
            )


def find_spans_brute_force(rows, length):
    encoded = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, text in sorted(encoded, key=lambda row: row[1]):
        for start in range(len(text) - length + 1):
            first_seen.setdefault(text[start : start + length], sort_key)
    for doc_id, sort_key, text in encoded:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_seen[text[start : start + length]] < sort_key:
                duplicate_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


def assert_matches_brute_force(docs, rows, length=50, **options):
    actual = remove_repeated_spans(docs, length, **options).collect()
    actual = (
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        find_spans_brute_force(rows, length)
    )


@pytest.mark.parametrize(
    ("length", "frequent", "fan_out"), [(50, 4096, 512), (50, 3, 3), (8, 40, 512)]
)
def test_removed_spans_match_brute_force(spark, monkeypatch, length, frequent, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    passage = generate_text(1, 60)
    digits = "".join(map(str, range(100, 140)))
    texts = [
        *(
            f"{generate_text(10 + n, n)} {passage[n:]} {generate_text(90 + n, 9)}"
            for n in range(60)
        ),
        *(replace_random_words(generate_text(2, 300), n, 6) for n in range(9)),
        *(
            digits[:30],
            digits[30:60],
            digits[:60],
            f"<{digits[:49]}>",
            f"[{digits[:50]}]",
            digits[:50] * 2,
        ),
        *(
            "ab" * 400,
            "ba" * 30,
            "a" * 70,
            "\x00" * 60,
            "\x00" * 49 + "z",
            generate_text(3, 30) * 3,
        ),
    ]
    rows = [
        *zip(random.Random(1).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, passage),
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows),
        rows,
        length,
        block_bytes=50_000,
        frequent=frequent,
    )


@pytest.mark.parametrize(("frequent", "fan_out"), [(4096, 512), (2, 3)])
def test_repeats_within_a_document_are_all_removed_or_all_kept(
    spark, monkeypatch, frequent, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rng = random.Random(2)
    passages = [
        generate_text(n // 4, 30)[rng.randrange(40) : rng.randrange(70, 160)]
        for n in range(40)
    ]
    texts = [
        *(passage * rng.randint(1, 9) for passage in passages),
        "a" * 55,
        "a" * 300_000,
        "ha " * 90,
        "ha " * 9000,
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, block_bytes=30_000, frequent=frequent
    )


@pytest.mark.parametrize("is_frequent", [False, True])
def test_long_periodic_text_emits_few_suffixes_for_sorting(is_frequent):
    layout = repeated_spans._Layout(
        50, parcels.MessageRouter(4), anchor_bits=30, frequent=4096
    )
    block = repeated_spans._Block(
        pa.table({"doc_id": [1], "text": ["ha " * 300_000], "destination": [0]})
    )
    anchors = np.unique(repeated_spans._build_segments(layout, block).anchors)
    shared_anchors = parcels.messages_to_table(
        [
            parcels.make_message(
                "shared", 0, 0, anchors, np.full(len(anchors), is_frequent)
            )
        ]
    )
    emitted_messages = parcels.messages_to_table(
        repeated_spans._emit_segments(layout, block, shared_anchors)
    )
    _, texts, *_ = parcels.concat_payloads(emitted_messages, "segments")
    assert 0 < len(texts) < 30


def test_sample_dataset_spans_match_brute_force(spark, data_root):
    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    assert_matches_brute_force(docs, docs.select("doc_id", "text").collect())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_empty_corpus_and_null_or_short_documents(spark, rows):
    assert_matches_brute_force(make_documents_df(spark, rows), rows)

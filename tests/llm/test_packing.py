from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import fragments
from ledgerlake.llm.fragments import resolve_vocabulary_path
from ledgerlake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from ledgerlake.llm.packing_plan import plan_sequences
from ledgerlake.llm.queries import PACKING_VOCABULARY
from ledgerlake.llm.token_ids import token_encoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'<|0aZé \u0085 　\x1c漢à🧪",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [PACKING_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(fragments, "REMEMBERED_FRAGMENTS", 100)
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    rng = random.Random(1)
    encode = token_encoder(resolve_vocabulary_path(name).read_text(encoding="utf-8"))
    for _ in range(5):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(1000)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(30))
def test_plan_packs_every_piece_once_within_capacity(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 60, 500])
    piece_counts = {
        rng.randint(1, capacity): rng.choice([1, 2, 3, 50, 10**10])
        for _ in range(rng.randint(1, 80))
    }
    packed_counts = Counter()
    for lengths, num_sequences in plan_sequences(piece_counts, capacity):
        assert sum(lengths) <= capacity and num_sequences > 0
        for length in lengths:
            packed_counts[length] += num_sequences
    assert packed_counts == piece_counts


def test_exact_fill_uses_fewer_sequences_than_best_fit():
    assert sorted(plan_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100)) == [
        ((27, 27, 23, 23), 3),
        ((51, 26, 23), 6),
    ]


def test_gap_filling_respects_available_piece_counts():
    assert sorted(plan_sequences({60: 1, 20: 1, 15: 1}, 100)) == [((60, 20, 15), 1)]


def test_packed_sequences_round_trip_document_tokens(spark):
    rows = [(n, generate_text(n, 1 + n * 7 % 90)) for n in range(300)] + EDGE_CASE_ROWS
    capacity = 128
    tokenizer, expected = (
        Tokenizer.from_file(str(resolve_vocabulary_path(PACKING_VOCABULARY))),
        [],
    )
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        spans = itertools.pairwise([0, *reversed(range(len(token_ids), 0, -capacity))])
        expected += [
            (doc_id, piece_idx, start, token_ids[start:end])
            for piece_idx, (start, end) in enumerate(spans)
        ]

    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, rows),
            resolve_vocabulary_path(PACKING_VOCABULARY),
            capacity,
        ),
        capacity,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    unpacked = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    assert to_sorted_tuples(unpacked) == to_sorted_tuples(expected)
    total_tokens = sum(len(piece[-1]) for piece in expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == capacity
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= 1.01 * total_tokens / capacity
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                make_documents_df(spark, []),
                resolve_vocabulary_path(PACKING_VOCABULARY),
            )
        ).collect()
        == []
    )

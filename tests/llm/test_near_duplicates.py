from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import near_duplicates, queries
from ledgerlake.llm.bag_minhash import (
    build_shingle_bags,
    compute_signatures,
    similarity_by_row,
    similarity_matrix,
)
from ledgerlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    join_query_to_source,
    replace_random_words,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)


def count_shingles(text, shingle_size=5):
    words = (text or "").lower().encode().split()
    return Counter(
        b" ".join(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def similarity(bag_a, bag_b):
    overlap = sum(
        min(bag_a[shingle], bag_b[shingle]) for shingle in bag_a.keys() & bag_b.keys()
    )
    return (
        overlap / (bag_a.total() + bag_b.total() - overlap)
        if overlap
        else float(not bag_a and not bag_b)
    )


def cluster_brute_force(rows):
    bags = [
        (doc_id, count_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    labels = {doc_id: doc_id for doc_id, _ in bags}
    for (id_a, bag_a), (id_b, bag_b) in itertools.combinations(bags, 2):
        if labels[id_a] != labels[id_b] and similarity(bag_a, bag_b) >= 0.8:
            min_label, max_label = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a b", "a b a b"),
        ("a " * 1000 + "b " * 37, "a " * 611),
        (generate_text(1, 900), generate_text(2, 700)),
        ("a", "b"),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(texts):
    expected = similarity(*(count_shingles(text, 1) for text in texts))
    signature_a, signature_b = compute_signatures(
        build_shingle_bags(pa.array(texts), 1), 20_000
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.012)
    assert similarity_matrix(build_shingle_bags(pa.array(texts), 1))[0, 1] == expected
    assert similarity_by_row(
        *(build_shingle_bags(pa.array([text]), 1) for text in texts)
    ) == [expected]


def test_signatures_are_independent_of_batching():
    texts = [generate_text(n, 1 + n * n) * (1 + n % 3) for n in range(40)]
    unbatched_signatures = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 125)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(pa.array(texts), 5), 125),
        unbatched_signatures,
    )


def test_clusters_match_brute_force(spark):
    passage = generate_text(1, 200)
    edit_chain = [generate_text(2, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    texts = [
        *(f"{passage} {generate_text(100 + n, 90 - n)}" for n in range(80)),
        *(
            replace_random_words(generate_text(3, 200), 200 + n, 1 + n % 5)
            for n in range(60)
        ),
        *edit_chain[::2],
        *edit_chain[1::2],
        generate_text(4, 100),
        generate_text(4, 100).upper().replace(" ", "\n "),
        " ".join([generate_text(4, 100)] * 2),
        *[generate_text(5, 50)] * 30,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = cluster_brute_force(rows) | {None: None}
    actual = cluster_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(tile_documents=8)
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, label, doc_id == label) for doc_id, label in expected.items()
    )


def test_clusters_match_brute_force_on_sample_documents(spark, data_root):
    rows = join_query_to_source(
        "documents", queries.near_duplicates, spark, data_root / "sf0.01"
    ).collect()
    assert {row.doc_id: row.class_id for row in rows} == cluster_brute_force(
        (row.doc_id, row.text) for row in rows
    )
    assert sum(row.kept for row in rows) < len({row.text for row in rows})


def test_finds_duplicate_pair_when_pivot_matches_neither_document(spark):
    passage = generate_text(1, 300)
    rows = [(n, f"{passage} {generate_text(10 + n, 100)}") for n in range(30)] + [
        (30, f"{passage} a"),
        (31, f"{passage} b"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, f"{passage} a")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert {row.doc_id for row in deduplicated_df.collect()} == {*range(31), None}


@pytest.fixture
def tiled(monkeypatch):
    """Record the IDs of documents that fall back to tiled pairwise comparison."""
    doc_ids = set()
    original_links_in_tiles = near_duplicates._links_in_tiles

    def spy_links_in_tiles(members_df, *args):
        doc_ids.update(
            row.doc_id
            for row in near_duplicates._filter_mixed_buckets(members_df).collect()
        )
        return original_links_in_tiles(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_links_in_tiles)
    return doc_ids


def generate_unique_words(namespace, count):
    return " ".join(f"w{namespace}x{i}" for i in range(count))


def test_clusters_many_templated_documents_without_tiling(spark, tiled):
    # The template has 200 shingles, so two texts are near duplicates if their suffixes total at most 50 words.
    suffix_lengths = {n: 45 - n % 26 for n in range(2000)}
    rows = [
        (
            n,
            f"{generate_unique_words('template', 204)} {generate_unique_words(n, count)}",
        )
        for n, count in suffix_lengths.items()
    ]
    actual = {
        row.doc_id: row.class_id
        for row in cluster_near_duplicates(make_documents_df(spark, rows)).collect()
    }
    assert actual == {
        n: 15 if count <= 30 else n for n, count in suffix_lengths.items()
    }
    assert not tiled


def test_tiled_comparison_finds_pairs_missed_by_pivots(spark, tiled):
    # Texts are built from a shared pool of paragraphs, so few shingles are unique to one document.
    paragraphs = [generate_unique_words(n, 15 + 9 * n) for n in range(9)]
    texts = [
        " ".join([generate_unique_words("template", 250), *pair])
        for pair in itertools.combinations(paragraphs, 2)
    ]
    rows = list(enumerate(reversed(texts)))
    actual = cluster_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(tile_documents=4)
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == cluster_brute_force(rows)
    assert tiled and 1 < sum(row.kept for row in actual) < len(rows)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_long_documents_use_smaller_tiles_that_cover_all_pairs(spark):
    members_df = spark.range(200).selectExpr(
        "id AS doc_id", "50000L AS weight", "1L AS bucket", "id AS component"
    )
    tiles = (
        near_duplicates._assign_tiles(members_df, SimilarityConfig())
        .groupBy("low", "high")
        .agg({"doc_id": "collect_list"})
    )
    tiles = [ids for _, _, ids in tiles.collect()]
    assert max(map(len, tiles)) < 45
    assert len({(a, b) for ids in tiles for a in ids for b in ids}) == 200**2

"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Documents that share an LSH band of their BagMinHash signatures are candidates. Candidates whose exact similarity
meets the threshold are joined by an edge, and clusters are the connected components. The result is the same as
verifying every pair in every bucket, but without enumerating all pairs:

1. Deduplicate identical texts, keeping one representative.
2. Verify each bucket member against the bucket's pivot (its smallest id). This resolves nearly all buckets.
3. In the other buckets, count each document's *exclusive* shingles: those found in no other cluster. They give an
   upper bound on its similarity to the rest of the bucket. Prune it if that bound is below the threshold.
4. Verify the rest against the member with the fewest exclusive shingles. Steps 3 and 4 resolve, in linear
   time, the large buckets caused by a shared passage, a template, or many edits of one text.
5. Compare the remaining members in tiles of bounded size, skipping pairs within a bucket's largest cluster.
   A tile returns at most one edge per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sha2,
    struct,
    try_divide,
    unhex,
)

from ledgerlake.llm.arrays import BLOCK_ROWS, iter_text_blocks, list_array
from ledgerlake.llm.bag_minhash import (
    build_shingle_bags,
    band_keys,
    compute_signatures,
    similarity_by_row,
    similarity_matrix,
)
from ledgerlake.llm.parcels import (
    Message,
    MessageRouter,
    concat_payloads,
    process_messages,
    emit_messages,
)
from ledgerlake.llm.runtime import (
    ScratchTables,
    prepare_session,
    map_texts,
    materialize_to_scratch,
    select_texts,
)
from ledgerlake.operators.graphs import connected_components
from ledgerlake.operators.joins import lookup_join

_SHINGLES_PER_PARTITION = 1 << 20
# A shingle found in at least this many documents of a batch is treated as shared and shuffled only once.
_COMMON_IN_BATCH = 16
# When sizing tiles, a document takes one extra slot per this many shingles.
_SHINGLES_PER_PLACE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms a single shingle.
        threshold: Minimum weighted Jaccard similarity for two documents to match.
        bands: Bands per signature.
        band_rows: Values per band. With the defaults, the false negative rate at the threshold is 1 in 20,000.
        tile_documents: A tile compares about twice this many documents, or fewer long ones. Does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_rows: int = 5
    tile_documents: int = 256


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `class_id` (its cluster's smallest id) and `kept` (whether the two are equal).

    Texts with no words, including nulls, form one cluster. Rows with the same id are one document, which can match
    on any of their texts. Rows with a null id are never compared: they are kept, with a null `class_id`.
    """
    prepare_session(docs.sparkSession)
    texts = select_texts(docs)
    signatures = texts.select(
        "doc_id",
        unhex(sha2("text", 256)).alias("digest"),
        map_texts(
            partial(_compute_lsh_buckets, likeness),
            "struct<weight: long, buckets: array<long>>",
        ).alias("signed"),
    )
    with ScratchTables() as scratch:
        signatures = scratch.store(signatures.select("doc_id", "digest", "signed.*"))
        keyed_signatures = signatures.where("doc_id IS NOT NULL")
        representatives = scratch.store(
            keyed_signatures.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        deduplicated = keyed_signatures.join(
            representatives, ["digest", "doc_id"], "left_semi"
        )
        members = scratch.store(_find_shared_buckets(deduplicated))
        candidates = scratch.store(
            texts.join(members.select("doc_id").distinct(), "doc_id").distinct()
        )
        clusters = _cluster_bucket_members(
            scratch, members, keyed_signatures, candidates, likeness
        )

        cluster_ids = clusters.groupBy("component").agg(F.min("node").alias("class_id"))
        clusters = lookup_join(clusters, cluster_ids, ["component"])
        assignments = lookup_join(
            signatures.select("doc_id", "digest"),
            representatives.toDF("digest", "node"),
            ["digest"],
            "left",
        )
        assignments = lookup_join(assignments, clusters, ["node"], "left").groupBy(
            "doc_id"
        )
        class_id = expr(
            "min(CASE WHEN doc_id IS NOT NULL THEN coalesce(class_id, node) END) AS class_id"
        )
        return materialize_to_scratch(
            assignments.agg(class_id).withColumn("kept", expr("doc_id <=> class_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of the documents that `cluster_near_duplicates` marks as `kept`."""
    duplicates = (
        cluster_near_duplicates(docs, likeness).where("NOT kept").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_lsh_buckets(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    weights, keys = [], []
    for block in iter_text_blocks(texts):
        bags = build_shingle_bags(block, likeness.shingle_words)
        weights.append(bags.totals)
        keys.append(
            band_keys(
                compute_signatures(bags, likeness.bands * likeness.band_rows),
                likeness.bands,
            )
        )
    buckets = list_array(
        np.concatenate(keys).ravel(), np.arange(len(texts) + 1) * likeness.bands
    )
    return pa.StructArray.from_arrays(
        [np.concatenate(weights), buckets], names=["weight", "buckets"]
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return `(doc_id, bucket, pivot)` for buckets with multiple documents. The pivot is the bucket's smallest id."""
    members = signatures.select("doc_id", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    return lookup_join(members, buckets.where("pivot < last").drop("last"), ["bucket"])


def _cluster_bucket_members(
    scratch: ScratchTables,
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return `(node, component)` for each document that matches another in any of its buckets."""
    pairs = members.selectExpr("doc_id", "pivot", "doc_id AS a", "pivot AS b")
    clusters = scratch.adopt(
        connected_components(_match_to_pivots(pairs, texts, likeness))
    )
    members = scratch.store(
        _filter_mixed_buckets(scratch.store(_attach_components(members, clusters)))
    )
    if members.isEmpty():
        return clusters

    weights = scratch.store(
        _compute_weight_bounds(scratch, members, signatures, texts, likeness)
    )
    members = scratch.store(_prune_candidates(members, weights, likeness))
    pairs = members.selectExpr(
        "doc_id", "pivot", "component AS a", "pivot_component AS b"
    )
    edges = scratch.store(_match_to_pivots(pairs, texts, likeness))
    edges = edges.union(
        scratch.store(
            _links_in_tiles(
                scratch.store(_update_components(members, edges)), texts, likeness
            )
        )
    )
    return (
        clusters
        if edges.isEmpty()
        else scratch.adopt(connected_components(edges.union(clusters)))
    )


def _match_to_pivots(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return an edge `(a, b)` between the clusters of each `doc_id` and its `pivot` if their texts meet the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                bags = (
                    build_shingle_bags(block[column], likeness.shingle_words)
                    for column in ("text", "pivot_text")
                )
                yield block.select(["a", "b"]).filter(
                    similarity_by_row(*bags) >= likeness.threshold
                )

    pairs = pairs.where("a != b").distinct().join(texts, "doc_id")
    return lookup_join(pairs, texts.toDF("pivot", "pivot_text"), ["pivot"]).mapInArrow(
        verify_pairs, "a long, b long"
    )


def _attach_components(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the non-pivot members with their current `component`."""
    joined = lookup_join(
        members.where("doc_id != pivot"),
        clusters.withColumnRenamed("node", "doc_id"),
        ["doc_id"],
        "left",
    )
    return joined.selectExpr(
        "doc_id", "bucket", "coalesce(component, doc_id) AS component"
    )


def _update_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the non-pivot members, assigning the pivot's `component` to clusters that have an edge to it."""
    merges = edges.distinct().selectExpr(
        "a AS component", "b AS pivot_component", "b AS joined"
    )
    joined = lookup_join(
        members.where("doc_id != pivot"),
        merges,
        ["component", "pivot_component"],
        "left",
    )
    return joined.selectExpr(
        "doc_id", "weight", "bucket", "coalesce(joined, component) AS component"
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("bucket").agg(
        expr("min(component) < max(component) AS mixed")
    )
    return lookup_join(members, buckets.where("mixed"), ["bucket"], "left_semi")


def _compute_weight_bounds(
    scratch: ScratchTables,
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Compute bounds over each member's texts: minimum `weight`, minimum exclusive (`private`) and maximum `shared` weight."""
    weights = (
        signatures.select("doc_id", "digest", "weight")
        .join(members.drop("bucket").distinct(), "doc_id")
        .distinct()
    )
    weights = weights.groupBy("doc_id", "component").agg(
        F.sum("weight").alias("total"), F.min("weight").alias("weight")
    )
    weights = scratch.store(weights)
    router = MessageRouter(
        1 + weights.agg(F.sum("total")).first()[0] // _SHINGLES_PER_PARTITION
    )
    shingles = router.forwarded(
        emit_messages(
            texts.join(weights, "doc_id"), partial(_emit_shingles, likeness, router)
        )
    )
    exclusive_weights = (
        process_messages(
            shingles, _compute_exclusive_weights, "doc_id long, private long"
        )
        .groupBy("doc_id")
        .sum("private")
    )
    weights = weights.join(
        exclusive_weights.toDF("doc_id", "private"), "doc_id", "left"
    ).fillna({"private": 0})
    return weights.selectExpr(
        "doc_id",
        "weight",
        "IF(weight = total, private, 0) AS private",
        "total - private AS shared",
    )


def _prune_candidates(
    members: DataFrame, weights: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match another cluster. Each bucket's `pivot` has its lowest exclusive weight.

    A member's intersection with a document in another cluster is at most its shared weight. Their union is at least
    its full weight plus the other document's exclusive weight, which is no less than the pivot's.
    """

    def can_meet_threshold(other_exclusive_weight: Column) -> Column:
        upper_bound = try_divide("shared", col("weight") + other_exclusive_weight)
        return coalesce(upper_bound, lit(1.0)) >= likeness.threshold

    members = members.join(weights.where(can_meet_threshold(lit(0))), "doc_id")
    pivots = members.groupBy("bucket").agg(
        F.min(struct("private", "doc_id", "component")).alias("typical")
    )
    return (
        lookup_join(members, pivots, ["bucket"])
        .where(can_meet_threshold(col("typical.private")))
        .withColumns(
            {
                "pivot": col("typical.doc_id"),
                "pivot_component": col("typical.component"),
            }
        )
        .select("doc_id", "weight", "bucket", "component", "pivot", "pivot_component")
    )


def _emit_shingles(
    likeness: SimilarityConfig, route: MessageRouter, sender: int, batch: pa.RecordBatch
) -> Iterable[Message]:
    for start in range(0, len(batch), BLOCK_ROWS):
        docs = batch.slice(start, BLOCK_ROWS)
        bags = build_shingle_bags(docs["text"], likeness.shingle_words)
        shingle_idx, unique_shingles = pd.factorize(bags.elements)
        is_common = np.bincount(shingle_idx) >= _COMMON_IN_BATCH
        yield from route.scatter(
            "common",
            unique_shingles[is_common] % route.destinations,
            sender,
            unique_shingles[is_common],
        )
        shingles, row_idx, weights = (
            column[~is_common[shingle_idx]]
            for column in (bags.elements, bags.rows, bags.weights)
        )
        id_columns = (
            docs[name].to_numpy()[row_idx] for name in ("doc_id", "component")
        )
        yield from route.scatter(
            "held",
            shingles % route.destinations,
            sender,
            shingles,
            weights,
            *id_columns,
        )


def _compute_exclusive_weights(_: int, parcels: pa.Table) -> pa.Table:
    """Sum, per document, the weights of this partition's shingles that appear in no other cluster."""
    shingles, weights, doc_ids, components = (
        concat_payloads(parcels, "held") or [np.zeros(0, np.int64)] * 4
    )
    (common_shingles,) = concat_payloads(parcels, "common") or [shingles[:0]]
    shingle_idx, unique_shingles = pd.factorize(shingles)
    reference_component = np.zeros(len(unique_shingles), np.int64)
    reference_component[shingle_idx] = components
    is_shared = np.isin(unique_shingles, common_shingles)
    is_shared[shingle_idx[components != reference_component[shingle_idx]]] = True
    doc_idx, doc_ids = pd.factorize(doc_ids)
    return pa.table(
        {
            "doc_id": doc_ids,
            "private": np.bincount(doc_idx, weights * ~is_shared[shingle_idx]).astype(
                np.int64
            ),
        }
    )


def _assign_tiles(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign members to tiles. Each bucket is hashed into blocks, largest cluster last, and a tile is a pair of blocks."""
    cluster_stats = members.groupBy("bucket", "component").agg(
        expr(f"sum(1 + weight DIV {_SHINGLES_PER_PLACE}) AS size"),
        expr("bit_xor(DISTINCT xxhash64(doc_id)) AS roster"),
    )
    buckets = cluster_stats.groupBy("bucket").agg(
        expr("max(struct(size, component)).component AS largest"),
        expr(
            f"ceil((sum(size) - max(size)) / {likeness.tile_documents}) AS loose_blocks"
        ),
        expr(f"ceil(max(size) / {likeness.tile_documents}) AS largest_blocks"),
        bit_xor("roster").alias("roster"),
    )
    # Deduplicate buckets, since many bands produce buckets with identical members.
    buckets = (
        buckets.where("loose_blocks > 0")
        .groupBy("roster")
        .agg(F.min(struct("*")).alias("one"))
        .select("one.*")
    )
    block_expr = """IF(component = largest,
        loose_blocks + pmod(xxhash64(doc_id), largest_blocks), pmod(xxhash64(doc_id), loose_blocks))"""
    partners_expr = (
        "sequence(0, loose_blocks + IF(component = largest, 0, largest_blocks) - 1)"
    )
    return (
        lookup_join(members, buckets, ["bucket"])
        .selectExpr(
            "doc_id",
            "component",
            "bucket",
            f"{block_expr} AS block",
            f"explode({partners_expr}) AS partner",
        )
        .where("block != partner")
        .selectExpr(
            "doc_id",
            "component",
            "bucket",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _links_in_tiles(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find edges between clusters by comparing all pairs of members within each tile."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        adjacency = (
            similarity_matrix(build_shingle_bags(tile["text"], likeness.shingle_words))
            >= likeness.threshold
        )
        labels = np.arange(len(tile))
        while (
            (min_labels := np.where(adjacency, labels, len(tile)).min(axis=1)) < labels
        ).any():
            labels = min_labels[min_labels]
        components = tile["component"].to_numpy()
        return pa.table({"a": components, "b": components[labels]}).filter(
            components != components[labels]
        )

    tiles = (
        _assign_tiles(members, likeness)
        .join(texts, "doc_id")
        .groupBy("bucket", "low", "high")
    )
    return tiles.applyInArrow(find_spanning_edges, "a long, b long")

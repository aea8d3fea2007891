"""Connected components and multi-source shortest paths on an undirected graph with edges `(a, b)`.

Both algorithms run to convergence regardless of path length. Each iteration is materialized to scratch storage,
which truncates lineage and limits the cost of a lost executor to one iteration. Only the final result is retained.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, row_number

from ledgerlake.operators.joins import lookup_join, union_all
from ledgerlake.session import run_concurrently
from ledgerlake.sources.folders import materialize, release

# Compact the materialized frontiers into one table at this count, to keep the query plan small in long searches.
_MAX_FRONTIERS = 16


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two `(node, neighbour)` rows, one per direction."""
    return edges.selectExpr(
        "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for each node with an edge to another node. The component ID is a member's ID.

    Each node is contracted into the neighbour with the smallest hash. This shrinks the graph by a constant factor,
    so the number of iterations is logarithmic even for one long chain (Bögeholz, Brand and Todor, 2020).
    """
    edges = materialize(_canonicalize_edges(edges))
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        # Reusing a seed for two iterations collapses a star of any size; reseeding randomizes the remaining graph.
        leaders = materialize(_select_leaders(edges, seed=len(contractions) // 2))
        contractions.append(leaders)
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = lookup_join(
                contracted, leaders.withColumnRenamed("node", endpoint), [endpoint]
            ).drop(endpoint)
            contracted = contracted.withColumnRenamed("component", endpoint)
        edges = _materialize_and_release(_canonicalize_edges(contracted), edges)

    labels = (
        contractions[-1]
        if contractions
        else edges.selectExpr("a AS node", "b AS component")
    )
    for leaders in reversed(contractions[:-1]):
        component_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = lookup_join(
            leaders, component_mapping, ["component"], "left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return _materialize_and_release(labels, edges, *contractions)


def _materialize_and_release(df: DataFrame, *intermediates: DataFrame) -> DataFrame:
    materialized = materialize(df)
    release(*intermediates)
    return materialized


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return expr(f"struct(xxhash64({column}, {seed}) AS hash, {column} AS id)")

    leader = F.min(least(sort_key("node"), sort_key("neighbour")))
    return _symmetrize_edges(edges).groupBy("node").agg(leader["id"].alias("component"))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `(node, distance, source)` for each node reachable from the given `(node, source)` rows.

    `distance` is the hop count, and ties go to the smallest source. This is a breadth-first search with path
    doubling: shortcuts along each node's two best-connected neighbours double in length every iteration.
    A chain of n nodes therefore takes about log n iterations, even with leaves or stars attached. The iteration
    count is bounded by the longest distance in the graph. Each iteration writes only the labels it improves.
    """
    spark = edges.sparkSession
    arcs = materialize(_symmetrize_edges(_canonicalize_edges(edges)))
    initial_labels = sources.groupBy("node").agg(
        expr("struct(0L AS distance, min(source) AS source) AS best")
    )
    frontier, walks, arc_count = run_concurrently(
        spark,
        partial(materialize, initial_labels),
        partial(_build_one_hop_walks, arcs),
        arcs.count,
    )
    frontiers = [frontier]
    all_walks = [walks]
    walk_length = 1
    moves = arcs.selectExpr("node", "neighbour AS target", "1L AS length")
    while not frontier.isEmpty():
        relax = partial(
            materialize, _improvements(frontier, moves, union_all(frontiers))
        )
        if walk_length < arc_count:
            frontier, walks = run_concurrently(
                spark, relax, partial(materialize, _double_walks(walks))
            )
            walk_length *= 2
            all_walks.append(walks)
            moves = moves.union(walks.selectExpr("node", "target", f"{walk_length}L"))
        else:
            frontier = relax()
        if len(frontiers) == _MAX_FRONTIERS:
            frontiers = [
                _materialize_and_release(_best(union_all(frontiers)), *frontiers)
            ]
        frontiers.append(frontier)
    return _materialize_and_release(
        _best(union_all(frontiers)).select("node", "best.*"),
        arcs,
        *frontiers,
        *all_walks,
    )


def _build_one_hop_walks(arcs: DataFrame) -> DataFrame:
    """Materialize one-hop walks from `node` via `neighbour` to `target`, with the next hop, if any, in `onward`.

    A node's top two neighbours are those with the most non-leaf neighbours. Walks pass through a node from
    one of its top neighbours to the other.
    """

    def join_neighbour_stats(node_stats: DataFrame) -> DataFrame:
        return lookup_join(
            arcs, node_stats.withColumnRenamed("node", "neighbour"), ["neighbour"]
        )

    non_leaf_counts = (
        join_neighbour_stats(arcs.groupBy("node").count())
        .groupBy("node")
        .agg(expr("count_if(count > 1) AS inner"))
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("inner"), "neighbour")
    )
    top_neighbours = materialize(
        join_neighbour_stats(non_leaf_counts)
        .select("node", "neighbour", rank.alias("place"))
        .where("place <= 2")
    )
    neighbour_pairs = (
        top_neighbours.groupBy("node")
        .agg(F.min("neighbour"), F.max("neighbour"))
        .toDF("target", "one", "other")
    )
    hops = lookup_join(
        top_neighbours.withColumn("target", col("neighbour")),
        neighbour_pairs.where("one != other"),
        ["target"],
        "left",
    )
    next_hop_expr = "CASE node WHEN one THEN other WHEN other THEN one END AS onward"
    return _materialize_and_release(
        hops.selectExpr("node", "neighbour", "target", next_hop_expr), top_neighbours
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Double each walk's length by joining it to its unique continuation. The number of walks never grows."""
    continuations = walks.selectExpr(
        "node AS target",
        "neighbour AS onward",
        "target AS far_target",
        "onward AS far_onward",
    )
    return walks.join(continuations, ["target", "onward"]).selectExpr(
        "node", "neighbour", "far_target AS target", "far_onward AS onward"
    )


def _best(labels: DataFrame) -> DataFrame:
    return labels.groupBy("node").agg(F.min("best").alias("best"))


def _improvements(
    frontier: DataFrame, moves: DataFrame, labels: DataFrame
) -> DataFrame:
    """Relax the edges leaving the frontier and return the labels that improve on all of a node's existing labels."""
    candidates = lookup_join(moves, frontier, ["node"]).selectExpr(
        "target AS node",
        "struct(best.distance + length AS distance, best.source AS source) AS best",
    )
    is_dominated = expr("node = labelled AND known <= best")
    return _best(candidates).join(
        labels.toDF("labelled", "known"), is_dominated, "left_anti"
    )

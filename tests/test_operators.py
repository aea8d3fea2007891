"""Test the generic operators against simple, single-task reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lag,
    last,
    lead,
    lit,
    stddev_samp,
)

from ledgerlake.operators import graphs
from ledgerlake.operators.fuzzy import with_typo_count, edit_distance_join
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import Timeline
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.rows import table


def make_timeline(df) -> Timeline:
    timeline = Timeline.of(df, ["key"], ["time", "id"])
    assert timeline.has_large_keys
    return timeline


def key_window():
    return Window.partitionBy("key").orderBy("time", "id")


def preceding_rows_window():
    return key_window().rowsBetween(Window.unboundedPreceding, -1)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: half the rows share one key, mostly at the same time. The null key is also hot."""
    rng, num_rows = random.Random(1), 3000
    return table(
        spark,
        id=range(num_rows),
        key=[
            rng.choice(["hot", "hot", None, f"k{rng.randrange(200)}"])
            for _ in range(num_rows)
        ],
        time=[rng.choice([7, 7, 7, None, rng.randrange(50)]) for _ in range(num_rows)],
        value=[
            rng.choice([None, rng.lognormvariate(3, 2), rng.random()])
            for _ in range(num_rows)
        ],
        rare=[i if rng.random() < 0.01 else None for i in range(num_rows)],
    )


@pytest.mark.parametrize("column", ["id", "rare"])
@pytest.mark.parametrize("partitions", [4, 200])
def test_previous_value_matches_native_window(skewed, configure, column, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    assert_same_rows(
        make_timeline(skewed).with_previous(column, "previous").rows,
        skewed.withColumn(
            "previous", last(column, ignorenulls=True).over(preceding_rows_window())
        ),
    )


def test_running_total_matches_native_window(skewed):
    assert_same_rows(
        make_timeline(skewed).with_earlier_total("rare", "total").rows,
        skewed.withColumn(
            "total", coalesce(F.sum("rare").over(preceding_rows_window()), lit(0))
        ),
    )


def test_chained_steps_match_native_window_when_filter_empties_slices(skewed):
    timeline = (
        make_timeline(skewed)
        .with_previous("id", "previous")
        .where("rare IS NOT NULL")
        .with_next("id", "next")
    )
    reference_df = skewed.withColumn("previous", lag("id").over(key_window())).where(
        "rare IS NOT NULL"
    )
    assert_same_rows(
        timeline.rows, reference_df.withColumn("next", lead("id").over(key_window()))
    )


def test_unskewed_keys_are_not_split(skewed):
    timeline = Timeline.of(skewed, ["id"], ["time"])
    assert not timeline.has_large_keys
    moments = timeline.with_earlier_moments("value").rows.select(
        "earlier_count", "earlier_mean", "earlier_stddev"
    )
    assert to_sorted_tuples(moments.distinct()) == [(0, None, None)]


@pytest.mark.parametrize("column", ["value", "rare"])
def test_running_moments_match_native_window(skewed, column):
    moments = {
        "earlier_count": count,
        "earlier_mean": avg,
        "earlier_stddev": stddev_samp,
    }
    assert_same_rows(
        make_timeline(skewed).with_earlier_moments(column).rows,
        skewed.withColumns(
            {
                name: agg_fn(column).over(preceding_rows_window())
                for name, agg_fn in moments.items()
            }
        ),
    )


def test_running_stddev_is_numerically_stable_for_large_close_values(spark):
    df = spark.range(2001).selectExpr(
        "id", "'k' AS key", "0 AS time", "1e9 + id % 2 * 0.25 AS value"
    )
    last_row = (
        make_timeline(df).with_earlier_moments("value").rows.where("id = 2000").first()
    )
    assert last_row.earlier_stddev == pytest.approx(
        0.125 * (2000 / 1999) ** 0.5, rel=1e-5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, how):
    facts = table(spark, key=["a", "a", "", None, "x"], fact=range(5))
    dimension = table(spark, key=["a", "a", "", None], detail=range(4))
    assert_same_rows(
        lookup_join(facts, dimension, ["key"], how), facts.join(dimension, "key", how)
    )


def test_null_safe_lookup_join_distinguishes_null_from_empty_string(spark):
    keys = table(spark, key=["", None])
    details = table(spark, key=["", None], detail=["empty", "null"])
    assert to_sorted_tuples(lookup_join(keys, details, ["key"], match_nulls=True)) == [
        ("", "empty"),
        (None, "null"),
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    texts, entries = (
        ["".join(rng.choices("aé𝒜", k=rng.randrange(9))) for _ in range(150)]
        for _ in range(2)
    )
    pairs = {
        (text, entry, edit_distance(text, entry)) for text in texts for entry in entries
    }
    actual = edit_distance_join(
        table(spark, text=[*texts, None]),
        "text",
        table(spark, entry=entries),
        "entry",
        edits,
    )
    assert sorted(to_sorted_tuples(actual)) == sorted(
        pair for pair in pairs if pair[2] <= edits
    )


def test_typo_count_is_edit_distance_up_to_two_with_single_transposition_as_one(spark):
    texts = [
        "".join(chars) for length in range(5) for chars in product("aé𝒜", repeat=length)
    ]
    pairs = table(spark, **dict(zip(("one", "other"), zip(*product(texts, texts)))))
    for left, right, typo_count in to_sorted_tuples(
        with_typo_count(pairs, "one", "other")
    ):
        transpositions = {
            left[:n] + left[n + 1] + left[n] + left[n + 2 :]
            for n in range(len(left) - 1)
        } - {left}
        assert typo_count == (
            1
            if right in transpositions
            else {0: 0, 1: 1, 2: 2}.get(edit_distance(left, right))
        )


def make_mixed_graph() -> list[tuple[int, int]]:
    """Build a long chain, a star, a ring, a ladder and random edges, plus a duplicate edge and a self-loop."""
    rng = random.Random(2)
    chain = list(pairwise(range(600)))
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    ring = list(pairwise([*range(2000, 2040), 2000]))
    ladder = [(node, node + step) for node in range(3000, 3010) for step in (1, 2)]
    sparse = [
        (rng.randrange(4000, 4100), rng.randrange(4100, 4200)) for _ in range(110)
    ]
    return chain + star + ring + ladder + sparse + [(1, 0), (5, 5)]


def breadth_first_search(
    edges: list[tuple[int, int]], sources: list[int]
) -> dict[int, tuple[int, int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = {source: (0, source) for source in sorted(sources)}
    queue = list(visited)
    for node in queue:
        distance, source = visited[node]
        for neighbour in neighbours[node] - visited.keys():
            visited[neighbour] = (distance + 1, source)
            queue.append(neighbour)
    return visited


@pytest.fixture
def writes(monkeypatch) -> list:
    """Record each DataFrame that a graph operator materializes. There are two per iteration."""
    written, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: written.append(df) or materialize(df)
    )
    return written


def test_connected_components_match_bfs_in_few_iterations(spark, writes):
    edges = make_mixed_graph()
    actual = defaultdict(set)
    for node, component in to_sorted_tuples(
        graphs.connected_components(table(spark, **dict(zip("ab", zip(*edges)))))
    ):
        actual[component].add(node)

    assert sorted(node for members in actual.values() for node in members) == sorted(
        {n for e in edges for n in e}
    )
    assert all(
        members == breadth_first_search(edges, [component]).keys()
        for component, members in actual.items()
    )
    assert len(writes) < 40


def test_nearest_sources_match_bfs_in_few_iterations(spark, writes):
    edges = make_mixed_graph()
    sources = [0, 40, 1007, 1005, 2003, 3000, 4001, 4150, 4151, 9999]
    actual = graphs.find_nearest_sources(
        table(spark, **dict(zip("ab", zip(*edges)))),
        table(spark, node=sources, source=sources),
    )
    assert to_sorted_tuples(actual) == sorted(
        (node, *label) for node, label in breadth_first_search(edges, sources).items()
    )
    assert len(writes) < 40


@pytest.mark.parametrize("twig", [1, 2], ids=["leaves", "stars"])
def test_branching_chain_converges_quickly_and_cleans_up_intermediate_results(
    spark, monkeypatch, twig
):
    chain = random.Random(5).sample(range(0, 10_000, 10), 256)
    edges = [*pairwise(chain), *((node, node + 1) for node in chain)]
    edges += [
        (node + 1, node + leaf) for node in chain for leaf in range(2, 7) if twig == 2
    ]
    iterations = []
    original_improvements = graphs._improvements
    monkeypatch.setattr(
        graphs,
        "_improvements",
        lambda *args: iterations.append(1) or original_improvements(*args),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))

    graph = table(spark, **dict(zip("ab", zip(*edges))))
    sources = chain[:1]
    actual = graphs.find_nearest_sources(
        graph, table(spark, node=sources, source=sources)
    )
    assert to_sorted_tuples(actual) == sorted(
        (node, *label) for node, label in breadth_first_search(edges, sources).items()
    )
    assert (
        len(iterations) < 20 and len(set(checkpoint_dir.glob("*")) - paths_before) == 1
    )

"""An exact edit-distance join implemented as an equi-join.

If a reference string is split into k + 1 segments, k edits leave at least one segment intact. Any string within
k edits therefore contains one of the segments near its original position. The range of positions to probe
follows Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011). Only strings that share a segment are compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length, levenshtein

from ledgerlake.functions.values import all_not_null
from ledgerlake.operators.joins import lookup_join


def edit_distance_join(
    df: DataFrame,
    text_col: str,
    reference_df: DataFrame,
    reference_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct pairs of `text_col` and `reference_col` within `max_edits`, with their `edit_distance`.

    Both sides are deduplicated first, so a frequent string costs no more than a rare one.
    """
    return (
        join_on_shared_segment(
            _distinct_non_null(df, text_col),
            text_col,
            _distinct_non_null(reference_df, reference_col),
            reference_col,
            max_edits,
        )
        .select(
            text_col,
            reference_col,
            levenshtein(text_col, reference_col, max_edits).alias("edit_distance"),
        )
        .where("edit_distance >= 0")
        .distinct()
    )


def join_on_shared_segment(
    df: DataFrame,
    text_col: str,
    reference_df: DataFrame,
    reference_col: str,
    max_edits: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return candidate pairs with equal `keys` whose strings may be within `max_edits`. Pairs may be duplicated."""
    num_segments = max_edits + 1
    segments = reference_df.select(
        "*",
        length(reference_col).alias("length"),
        _explode_range(0, max_edits, "piece"),
    )
    probes = (
        df.select("*", expr(f"inline(array({_alignments(max_edits)}))"))
        .withColumn("length", length(text_col) - col("longer_by"))
        .where(f"length >= 0 AND piece * length DIV {num_segments} + shift >= 0")
        .select(
            *df.columns,
            "length",
            "piece",
            _segment(text_col, num_segments, shift="shift"),
        )
    )
    segment_keys = ["length", "piece", "segment"]
    return lookup_join(
        probes,
        segments.select("*", _segment(reference_col, num_segments, shift="0")),
        [*keys, *segment_keys],
    ).drop(*segment_keys)


def with_typo_count(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add `slips`, the typo count between two strings: 0, 1, 2, or null if more. Runs in linear time in their length.

    A typo is a deletion, insertion or substitution. An adjacent transposition counts as one if nothing else differs.
    """
    char_matches = "zip_with(split(_a, ''), split(_b, ''), (a, b) -> a <=> b)"
    first_difference = expr(
        f"int(array_position(array_append({char_matches}, false), false))"
    )
    reversed_suffixes = {
        name: expr(f"reverse(substring({name}, _first_difference))")
        for name in ("_a", "_b")
    }
    trimmed = pairs.withColumns({"_a": col(left_col), "_b": col(right_col)})
    for _ in ("common start", "common end"):
        trimmed = trimmed.withColumn("_first_difference", first_difference).withColumns(
            reversed_suffixes
        )
    # With the common prefix and suffix removed, the strings differ at both ends, so two typos must be one at
    # each end. Each typo consumes a character from one or both strings.
    has_two_typos = " OR ".join(
        f"(length(_a) >= {a_head + a_tail} AND length(_b) >= {b_head + b_tail} AND "
        f"substring(_a, {1 + a_head}, length(_a) - {a_head + a_tail}) = substring(_b, {1 + b_head}, length(_b) - {b_head + b_tail}))"
        for (a_head, b_head), (a_tail, b_tail) in product(
            [(1, 1), (1, 0), (0, 1)], repeat=2
        )
    )
    typo_count_expr = f"""CASE WHEN _a = _b THEN 0
        WHEN greatest(length(_a), length(_b)) = 1 OR length(_a) = 2 AND _a = reverse(_b) THEN 1
        WHEN {has_two_typos} THEN 2 END AS slips"""
    return trimmed.select(*pairs.columns, expr(typo_count_expr))


def _distinct_non_null(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(all_not_null(column)).distinct()


def _explode_range(first: int, last: int, name: str) -> Column:
    return expr(f"explode(sequence({first}, {last})) AS {name}")


def _segment(column: str, num_segments: int, shift: str) -> Column:
    """Extract the substring at the position of segment `piece` in a string of size `length`, offset by `shift`."""
    start = f"piece * length DIV {num_segments}"
    end = f"(piece + 1) * length DIV {num_segments}"
    return expr(
        f"substring(`{column}`, int({start} + {shift} + 1), int({end} - {start})) AS segment"
    )


def _alignments(max_edits: int) -> str:
    """List the alignments of an intact segment as SQL structs: segment i has at most i edits before it, the rest after."""
    return ", ".join(
        f"struct({length_diff} AS longer_by, {segment_index} AS piece, {shift} AS shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    )

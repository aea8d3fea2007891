"""Skew-resistant window operations over the ordered rows of each key.

A window partitioned by customer sorts the busiest customer's entire history in a single task. `Timeline`
applies order-preserving salting to such hot keys:

1. A bounded sample of rows provides range boundaries, which split each hot key into consecutive slices.
2. The window function runs within each slice.
3. Each slice is aggregated to one summary row, and the summaries of the key's other slices are merged in.

The boundaries only affect how work is distributed. Every row is processed, and the result matches a plain
window, which is all that runs when there are no hot keys. The task count scales with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    first,
    flatten,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    sort_array,
    struct,
    try_divide,
    var_pop,
    xxhash64,
)

from ledgerlake.operators.joins import lookup_join
from ledgerlake.session import shuffle_partitions

CUTS_PER_SHUFFLE_PARTITION = 16

# Sorting this many transactions takes under 64 MB.
ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create with `of`, chain the `with_*` methods, and read the result from `rows`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    has_large_keys: bool
    partitions: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Timeline:
        """Split hot keys into slices. `order_by` sorts ascending with nulls first and must be unique within a key.

        Sampling the boundaries requires a count and a shuffle-free scan, so `df` should be cheap to read.
        """
        spark = df.sparkSession
        row_count = df.count()
        num_partitions = math.ceil(row_count / ROWS_PER_PARTITION)
        boundary_count = CUTS_PER_SHUFFLE_PARTITION * max(
            num_partitions, shuffle_partitions(spark)
        )
        positioned = df.withColumns({"_position": struct(*order_by), "_slice": lit(0)})
        boundaries = _sample_range_boundaries(
            positioned, keys, boundary_count, row_count
        ).toArrow()
        if not boundaries.num_rows:
            return cls(
                positioned.withColumn("_large", lit(False)),
                keys,
                order_by,
                False,
                num_partitions,
            )

        # Like the slice summaries, this is safe to broadcast: its size is set by the boundaries, not the input rows.
        sliced = lookup_join(
            positioned,
            broadcast(spark.createDataFrame(boundaries)),
            keys,
            "left",
            match_nulls=True,
        )
        max_boundaries = max(map(len, boundaries["_cuts"]))
        # Count the boundaries at or before each row with a binary search, unrolled to stay in whole-stage codegen.
        for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
            boundary_reached = f"get(_cuts, _slice + {step - 1}) <= _position"
            sliced = sliced.withColumn(
                "_slice", expr(f"_slice + IF({boundary_reached}, {step}, 0)")
            )
        return cls(
            sliced.withColumn("_large", isnotnull("_cuts")).drop("_cuts"),
            keys,
            order_by,
            True,
            num_partitions,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_position", "_slice", "_large")

    def where(self, condition: Column | str) -> Timeline:
        return replace(self, sliced=self.sliced.where(condition))

    def with_previous(self, value: str, name: str) -> Timeline:
        """Add the last non-null value of the SQL expression `value` over the key's preceding rows."""
        scanned = self._scan(
            within=lambda window: last(expr(value), ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
            summary=expr(
                f"max_by({value}, _position) FILTER (WHERE {value} IS NOT NULL)"
            ),
            across=lambda window: last("_summary", ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
        )
        return self._adding(scanned, f"coalesce(_within, _carried) AS {name}")

    def with_next(self, value: str, name: str) -> Timeline:
        """Add the SQL expression `value` evaluated on the key's next row. The expression must not be null."""
        scanned = self._scan(
            within=lead(expr(value)).over,
            summary=expr(f"min_by({value}, _position)"),
            across=lead("_summary").over,
        )
        return self._adding(scanned, f"coalesce(_within, _carried) AS {name}")

    def with_earlier_total(self, value: str, name: str) -> Timeline:
        """Add the running sum of the SQL expression `value` over the key's preceding rows (0 for the first row)."""
        scanned = self._scan(
            within=lambda window: F.sum(expr(value)).over(
                _preceding_rows_frame(window)
            ),
            summary=F.sum(expr(value)),
            across=lambda window: F.sum("_summary").over(_preceding_rows_frame(window)),
        )
        return self._adding(
            scanned, f"coalesce(_within, 0) + coalesce(_carried, 0) AS {name}"
        )

    def with_earlier_moments(self, column: str) -> Timeline:
        """Add `earlier_count`, `earlier_mean` and `earlier_stddev` (sample) of a column over the preceding rows.

        Slices are merged using their means and variances (Chan, Golub and LeVeque, 1979) rather than sums of
        squares, which suffer catastrophic cancellation for large, nearly equal amounts.
        """
        moments = {"n": F.count(column), "mean": avg(column), "var": var_pop(column)}
        scanned = self._scan(
            within=lambda window: struct(
                *[
                    agg.over(_preceding_rows_frame(window)).alias(name)
                    for name, agg in moments.items()
                ]
            ),
            summary=struct(*[agg.alias(name) for name, agg in moments.items()]),
            across=_pooled_moments,
        )
        count = "(_within.n + coalesce(_carried.n, 0))"
        weight = f"try_divide(coalesce(_carried.n, 0), {count})"
        mean_delta = "coalesce(_carried.mean - _within.mean, 0)"
        variance = f"""
            (1 - {weight}) * coalesce(_within.var, 0) + {weight} * coalesce(_carried.var, 0)
            + {weight} * (1 - {weight}) * pow({mean_delta}, 2)
        """
        return self._adding(
            scanned,
            f"{count} AS earlier_count",
            f"coalesce(_within.mean + {weight} * {mean_delta}, _carried.mean) AS earlier_mean",
            f"sqrt(({variance}) * try_divide({count}, {count} - 1)) AS earlier_stddev",
        )

    def with_crowding(
        self, time: str, lookback: int, limit: int, name: str
    ) -> Timeline:
        """Flag rows whose key has more than `limit` rows in the inclusive range [`time` - `lookback`, `time`].

        The SQL expression `time` must be an integer that is non-decreasing in the sort order. The `limit` nearest
        rows on either side of a slice then suffice to determine the flag, so only their times are propagated.
        """
        overlap_rows = max(limit, 1)

        def count_in_lookback(window: WindowSpec) -> Column:
            # Subtracting two running counts takes linear time, whereas a sliding frame is recomputed for every row.
            time_window = window.orderBy("_time")
            expired_frame = time_window.rangeBetween(
                Window.unboundedPreceding, -lookback - 1
            )
            return F.count("*").over(time_window) - F.count("*").over(expired_frame)

        def is_near_boundary(window: WindowSpec) -> Column:
            time_window = window.orderBy("_time")
            return (
                lag("_time", overlap_rows).over(time_window).isNull()
                | lead("_time", overlap_rows).over(time_window).isNull()
            )

        def collect_adjacent_times(window: WindowSpec) -> Column:
            preceding = flatten(
                collect_list("_summary").over(window.rowsBetween(-overlap_rows, -1))
            )
            following = flatten(
                collect_list("_summary").over(window.rowsBetween(1, overlap_rows))
            )
            return concat(
                F.slice(sort_array(preceding, asc=False), 1, overlap_rows),
                F.slice(sort_array(following), 1, overlap_rows),
            )

        timeline = replace(self, sliced=self.sliced.withColumn("_time", expr(time)))
        boundary_rows = (
            timeline.where("_large")._within_slices(is_near_boundary).where("_within")
        )
        scanned = timeline._scan(
            within=count_in_lookback,
            summary=collect_list("_time"),
            across=collect_adjacent_times,
            summarised=boundary_rows,
        )
        cross_slice_count = f"coalesce(array_size(filter(_carried, other -> other BETWEEN _time - {lookback} AND _time)), 0)"
        exceeds_limit = expr(
            f"_within > {limit} OR _within + {cross_slice_count if self.has_large_keys else 0} > {limit}"
        )
        return self._adding(scanned.withColumn(name, exceeds_limit).drop("_time"))

    def _scan(
        self,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[WindowSpec], Column],
        summarised: DataFrame | None = None,
    ) -> DataFrame:
        """Add `_within` from a window over the row's slice, and `_carried` from a window over its key's slice summaries.

        If the summaries need only a subset of each slice's rows, pass that subset as `summarised`.
        """
        slice_keys = [*self.keys, "_slice"]
        scanned = self._within_slices(within)
        if not self.has_large_keys:
            return scanned.withColumn(
                "_carried", lit(None).cast(scanned.schema["_within"].dataType)
            )

        hot_key_rows = self.sliced.where("_large") if summarised is None else summarised
        summaries = hot_key_rows.groupBy(slice_keys).agg(summary.alias("_summary"))
        cross_slice_values = summaries.withColumn(
            "_carried", across(Window.partitionBy(*self.keys).orderBy("_slice"))
        )
        return lookup_join(
            scanned,
            broadcast(cross_slice_values.drop("_summary")),
            slice_keys,
            "left",
            match_nulls=True,
        )

    def _within_slices(self, within: Callable[[WindowSpec], Column]) -> DataFrame:
        """Add `_within` by evaluating a window expression over the row's slice."""
        # Sorting by a hash first is much cheaper than comparing IDs that share a common prefix.
        hashed = self.sliced.withColumn("_hash", xxhash64(*self.keys, "_slice"))
        if self.partitions > 1:
            # By default, Spark starts from the session's shuffle partition count and coalesces by compressed size.
            parallelism = hashed.sparkSession.sparkContext.defaultParallelism
            hashed = hashed.repartition(max(self.partitions, parallelism), "_hash")
        slice_window = Window.partitionBy(
            "_hash", *self.keys, "_slice", "_large"
        ).orderBy(*self.order)
        return hashed.withColumn("_within", within(slice_window)).drop("_hash")

    def _adding(self, scanned: DataFrame, *expressions: str) -> Timeline:
        return replace(
            self,
            sliced=scanned.selectExpr("* EXCEPT (_within, _carried)", *expressions),
        )


def as_of_join(
    facts: DataFrame, events: DataFrame, key: str, time: str, fact_id: str, value: str
) -> DataFrame:
    """Add to each fact the `value` of its key's latest event at or before its `time`, or null if there is none.

    Events must be unique per key and time and have a non-null value. They are unioned with the facts, sorted and
    forward-filled, which avoids a range join comparing every fact with every event of the same key.
    """
    combined = facts.unionByName(
        events.select(key, time, col(value).alias("_event")), allowMissingColumns=True
    )
    # Nulls sort first: events have a null fact ID, so they precede facts with the same time, and facts with
    # a null time precede every event.
    forward_filled = Timeline.of(combined, [key], [time, fact_id]).with_previous(
        "_event", value
    )
    return forward_filled.rows.where("_event IS NULL").drop("_event")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _pooled_moments(window: WindowSpec) -> Column:
    """Pool the moments of all preceding slices, centred on the first slice's mean for numerical stability."""
    preceding_frame = _preceding_rows_frame(window)
    reference_mean = first("_summary.mean", ignorenulls=True).over(window)
    slice_size = col("_summary.n")
    offset = col("_summary.mean") - reference_mean
    count = F.sum(slice_size).over(preceding_frame)
    mean_offset = try_divide(F.sum(slice_size * offset).over(preceding_frame), count)
    second_moment = try_divide(
        F.sum(slice_size * (col("_summary.var") + offset * offset)).over(
            preceding_frame
        ),
        count,
    )
    return struct(
        count.alias("n"),
        (reference_mean + mean_offset).alias("mean"),
        F.abs(second_moment - mean_offset * mean_offset).alias("var"),
    )


def _sample_range_boundaries(
    df: DataFrame, keys: Sequence[str], boundary_count: int, row_count: int
) -> DataFrame:
    """Return the sorted range boundaries (`_cuts`) of each key large enough to fill half a shuffle partition.

    About `boundary_count` rows are sampled uniformly, as in range partitioning, so each key gets boundaries
    in proportion to its row count, however its rows are distributed over time.
    """
    return (
        df.select(*keys, "_position")
        .sample(min(1.0, boundary_count / max(row_count, 1)), seed=0)
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(_position)) AS _cuts"))
        .where(f"size(_cuts) >= {CUTS_PER_SHUFFLE_PARTITION // 2}")
    )

"""Compute running totals over a whole table without moving it into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from ledgerlake.llm.runtime import ScratchTables, materialize_to_scratch


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add the sum of each of `values` over all preceding rows in `order_by` order, and materialize the result.

    Rows are range-partitioned into similar sizes, which may split rows that share the first sort key. Each partition
    is summed in one task. Only the partition totals are gathered and broadcast, with at most one row per shuffle
    partition. `df` is evaluated twice, so it should already be materialized.
    """

    def sum_preceding(window: Window, value: Column) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    with ScratchTables() as scratch:
        partitioned = scratch.store(
            df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
        )
        totals = partitioned.groupBy("_slice").agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        global_window = Window.orderBy("_slice")
        partition_window = Window.partitionBy("_slice").orderBy(*order_by)
        offsets = struct(
            *(sum_preceding(global_window, col(name)).alias(name) for name in values)
        )
        with_offsets = partitioned.join(
            broadcast(totals.select("_slice", offsets.alias("_base"))), "_slice"
        )
        prefix_sums = {
            name: col("_base")[name] + sum_preceding(partition_window, value)
            for name, value in values.items()
        }
        return materialize_to_scratch(
            with_offsets.withColumns(prefix_sums).drop("_slice", "_base")
        )

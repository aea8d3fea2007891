"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the number of rows or customers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    xxhash64,
)

from ledgerlake.feeds import BRANCH_FK, CUSTOMER_FK
from ledgerlake.functions.times import month_start, parse_time
from ledgerlake.functions.values import all_not_null
from ledgerlake.session import shuffle_partitions

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def build_customer_sketches(
    raw_transactions: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Build a HyperLogLog `sketch` of customers per branch and month (by default at most 16 KB, about 0.8% error)."""
    # Hash the id first, because sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64(CUSTOMER_FK), precision_bits)
    return (
        _limit_partitions(raw_transactions)
        .where(all_not_null(CUSTOMER_FK, BRANCH_FK))
        .withColumn("transaction_month", month_start(parse_time("timestamp")))
        .where(all_not_null("transaction_month"))
        .groupBy(BRANCH_FK, "transaction_month")
        .agg(sketch.alias("sketch"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a cube of branch and month. Rolled-up dimensions are null."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube(BRANCH_FK, "transaction_month").agg(
        estimate.alias("active_customers")
    )


def estimate_amount_percentiles(
    transactions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate amount quantiles per currency and channel, with a rank error of at most n / `accuracy`."""
    return (
        _limit_partitions(transactions)
        .where(all_not_null("amount"))
        .groupBy("currency", "channel")
        .agg(
            count("*").alias("transaction_count"),
            percentile_approx("amount", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *[f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(raw_transactions: DataFrame, support: float = 0.02) -> DataFrame:
    """Return all customers whose fraction of a branch's rows exceeds `support`, and none below `support` / 2.

    A frequent-items sketch with m counters has an error below 3.5 n / m rows. It is sized to keep that under
    a quarter of `support`, and the filter threshold is the midpoint of the two bounds.
    """
    top_k = math.ceil(2 / support)
    max_items_tracked = math.ceil(20 / support)
    return (
        _limit_partitions(raw_transactions)
        .where(all_not_null(BRANCH_FK, CUSTOMER_FK))
        .groupBy(BRANCH_FK)
        .agg(
            expr(f"approx_top_k({CUSTOMER_FK}, {top_k}, {max_items_tracked}) AS top"),
            count("*").alias("branch_rows"),
        )
        .select(
            BRANCH_FK, inline("top").alias(CUSTOMER_FK, "estimated_rows"), "branch_rows"
        )
        .where(col("estimated_rows") >= 0.75 * support * col("branch_rows"))
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce input splits to about one partition per core, since one task merges all of a group's partial sketches."""
    spark = df.sparkSession
    return df.coalesce(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )

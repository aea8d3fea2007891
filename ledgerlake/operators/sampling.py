"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, row_number, xxhash64

from ledgerlake.operators.joins import lookup_join

BAND_BITS = 12


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    row_id: str,
    downsample_factor: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ceil(n / `downsample_factor`) rows from each stratum of n rows and add their `sample_weight`.

    The rows with the smallest hashes of the unique `row_id` are selected, so the sample doesn't depend on row
    order or partitioning. To avoid sorting a whole stratum, hashes are counted in narrow buckets, and only
    rows in the buckets that contribute to the sample are shuffled and ranked.
    """
    # Hashes well above the sampling fraction share one overflow bucket, which only small strata ever sample from.
    bucket_expr = f"least(shiftrightunsigned(_lot, {64 - BAND_BITS}), {2 * 2**BAND_BITS // downsample_factor + 1})"
    bucketed = df.withColumn("_lot", xxhash64(row_id, lit(seed))).withColumn(
        "_band", expr(bucket_expr)
    )
    stratum_window = Window.partitionBy(*strata)
    bucket_quotas = (
        bucketed.groupBy(*strata, "_band")
        .agg(count("*").alias("_rows"))
        .withColumns(
            {
                "_size": F.sum("_rows").over(stratum_window),
                "_upto": F.sum("_rows").over(stratum_window.orderBy("_band")),
            }
        )
        .withColumn(
            "_quota", expr(f"(_size + {downsample_factor - 1}) DIV {downsample_factor}")
        )
        .selectExpr(
            *strata,
            "_band",
            "_quota - (_upto - _rows) AS _open",
            "_size / _quota AS sample_weight",
        )
        .where("_open > 0")
    )
    rank = row_number().over(
        Window.partitionBy(*strata, "_band").orderBy("_lot", row_id)
    )
    return (
        lookup_join(bucketed, bucket_quotas, [*strata, "_band"], match_nulls=True)
        .withColumn("_place", rank)
        .where("_place <= _open")
        .select(*df.columns, "sample_weight")
    )

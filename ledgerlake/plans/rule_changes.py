"""Impact analysis of rule changes on the published flags and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from ledgerlake.rules import FLAGS, SEGMENTS


def count_rule_hits(flags: DataFrame, segments: DataFrame) -> DataFrame:
    """Count rows per `rule_name` and `id` (the transaction id for flags, the customer id for segments)."""
    hits = flags.select("flag_type", "transaction_id").union(
        segments.select("segment_name", "customer_id")
    )
    return hits.toDF("rule_name", "id").groupBy("rule_name", "id").count()


def compare_rule_hits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `count_rule_hits` results, returning each rule's row counts and number of ids added and removed."""
    rule_names = [flag.flag_type for flag in FLAGS] + [
        segment.name for segment in SEGMENTS
    ]
    rule_placeholders = before.sparkSession.range(1).select(
        explode(lit(rule_names)), lit(None), lit(0), lit(0)
    )
    return (
        before.selectExpr("rule_name", "id", "count AS old", "0 AS new")
        .union(after.selectExpr("rule_name", "id", "0", "count"))
        .union(rule_placeholders)
        .groupBy("rule_name", "id")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .groupBy("rule_name")
        .agg(
            F.sum("old").alias("rows_before"),
            F.sum("new").alias("rows_after"),
            expr("count(id) FILTER (WHERE old = 0) AS ids_added"),
            expr("count(id) FILTER (WHERE new = 0) AS ids_removed"),
        )
    )

"""SCD Type 2 customer history: every version of each customer with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from ledgerlake.feeds import CUSTOMERS
from ledgerlake.functions.customers import credit_band
from ledgerlake.functions.times import parse_time
from ledgerlake.functions.values import all_not_null
from ledgerlake.operators.duplicates import first_per_key
from ledgerlake.operators.ordered import Timeline
from ledgerlake.plans.current import build_dedup_ordering

TRACKED_COLUMNS = ["name", "email", "phone", "address", "credit_score"]


def deduplicate_updates(raw_customers: DataFrame) -> DataFrame:
    """Return the most recently loaded raw row for each customer and parseable `last_update`."""
    valid_updates = raw_customers.where(
        all_not_null("customer_id") & parse_time("last_update").isNotNull()
    )
    return first_per_key(
        valid_updates, ["customer_id", "last_update"], build_dedup_ordering(CUSTOMERS)
    )


def build_scd2_versions(updates: DataFrame) -> DataFrame:
    """Create a numbered version for each update that changes a tracked column. `valid_to` is exclusive."""
    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    changes = (
        Timeline.of(
            updates.withColumn("valid_from", parse_time("last_update")),
            ["customer_id"],
            ["valid_from"],
        )
        .with_previous(tracked_struct, "previous")
        .where(f"{tracked_struct} IS DISTINCT FROM previous")
        .with_earlier_total("1", "earlier_versions")
        .with_next("valid_from", "valid_to")
    )
    return changes.rows.selectExpr(
        "customer_id",
        "int(earlier_versions + 1) AS version_no",
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def count_credit_band_transitions(history: DataFrame) -> DataFrame:
    """Count credit score changes by previous and new credit band, including changes within the same band."""
    score_changes = (
        Timeline.of(
            history.where(all_not_null("credit_score")), ["customer_id"], ["valid_from"]
        )
        .with_previous("credit_score", "earlier_score")
        .rows.where("earlier_score != credit_score")
    )
    return (
        score_changes.groupBy(
            credit_band("earlier_score").alias("from_band"),
            credit_band("credit_score").alias("to_band"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            expr("avg(bigint(credit_score) - earlier_score) AS mean_change"),
        )
        .withColumn(
            "share_of_from",
            col("moves") / F.sum("moves").over(Window.partitionBy("from_band")),
        )
    )

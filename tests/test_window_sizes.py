"""Tests that fraud rules bound the rows per task, regardless of session partition settings or data skew."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, unix_seconds

from ledgerlake.operators import ordered
from ledgerlake.plans import fraud
from ledgerlake.queries.catalogue import QUERIES
from ledgerlake.rules import FraudRules
from ledgerlake.session import INITIAL_PARTITIONS_KEY
from ledgerlake.sources import sizing
from tests.comparing import assert_same_rows, get_physical_plan, to_sorted_tuples
from tests.rows import transaction, write_extracts

ROWS_PER_TASK = 500


@pytest.fixture
def small_tasks(configure, monkeypatch) -> None:
    monkeypatch.setattr(ordered, "ROWS_PER_PARTITION", ROWS_PER_TASK)
    configure({INITIAL_PARTITIONS_KEY: 4, "spark.sql.autoBroadcastJoinThreshold": -1})


def generate_transactions(
    spark, num_rows: int, customer_id: str, amount: str = "10", minute: str = "id"
) -> DataFrame:
    """Generate current transactions from SQL expressions over the row index, `id`."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id AS transaction_id",
        f"string({customer_id}) AS customer_id_trans",
        f"double({amount}) AS amount",
        "'USD' AS currency",
        "'payment' AS transaction_type",
        f"timestamp_seconds(60 * ({minute})) AS timestamp",
    )


def get_max_partition_rows(df: DataFrame) -> int:
    return (
        df.select("*", spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
    )


@pytest.mark.parametrize("count", [8000, 24_000])
def test_outlier_detection_task_count_scales_with_input_size(spark, small_tasks, count):
    flagged_df = fraud.detect_amount_outliers(
        generate_transactions(
            spark, count, "id DIV 8", amount="IF(id % 8 = 7, 500, 10)"
        )
    )
    assert to_sorted_tuples(flagged_df.select("transaction_id")) == [
        (i,) for i in range(7, count, 8)
    ]
    assert 8 * get_max_partition_rows(flagged_df) < 2 * ROWS_PER_TASK


def test_long_duplicate_charge_sequence_is_partitioned_by_row_count(spark, small_tasks):
    flagged_df = fraud.detect_duplicate_charges(
        generate_transactions(spark, 24_000, "id DIV 12000")
    )
    expected_pairs = [(i, i - 1) for i in range(24_000) if i % 12_000]
    assert (
        to_sorted_tuples(flagged_df.select("transaction_id", "previous_transaction_id"))
        == expected_pairs
    )
    assert get_max_partition_rows(flagged_df) < 4 * ROWS_PER_TASK


def test_window_sized_by_row_count_uses_single_shuffle(spark, small_tasks):
    flagged_df = fraud.detect_duplicate_charges(
        generate_transactions(
            spark, 8000, "id DIV 2", amount="IF(id % 2 = 0, '0.0', '-0.0')"
        )
    )
    assert get_physical_plan(flagged_df).count("Exchange") == 1
    assert flagged_df.count() == 4000


@pytest.mark.parametrize(
    "switch",
    ["spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled"],
)
def test_shuffle_partitions_increase_without_adaptive_coalescing(
    spark, tmp_path, configure, monkeypatch, switch
):
    rows = [transaction(f"T{i:04}", f"C{i // 2}") for i in range(4000)]
    data_dir = write_extracts(tmp_path, raw_transactions=rows)
    size_bytes = (tmp_path / "raw_transactions.parquet").stat().st_size
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_PARTITION", size_bytes // 20 + 1)
    configure(
        {
            **sizing.LARGE_INPUT_DEFAULTS,
            INITIAL_PARTITIONS_KEY: 50,
            "spark.sql.shuffle.partitions": 4,
            switch: False,
        }
    )
    flagged_df = QUERIES["flag_double_charges"](spark, data_dir)
    assert to_sorted_tuples(flagged_df.select("transaction_id")) == [
        (row["transaction_id"],) for row in rows[1::2]
    ]
    assert get_max_partition_rows(flagged_df) < 200


def test_skewed_customer_minute_is_spread_across_tasks(spark, small_tasks):
    flagged_df = fraud.detect_high_velocity(
        generate_transactions(
            spark, 24_000, "greatest(id, 11999)", minute="id DIV 12000"
        )
    )
    assert to_sorted_tuples(flagged_df.select("transaction_id")) == [
        (i,) for i in range(12_000)
    ]
    assert get_max_partition_rows(flagged_df) < 4 * ROWS_PER_TASK


@pytest.mark.parametrize("partitions", [2, 40])
@pytest.mark.parametrize("limit", [0, 1, 5, 9])
def test_velocity_detection_matches_range_window_across_bucket_sizes(
    spark, configure, partitions, limit
):
    configure({INITIAL_PARTITIONS_KEY: partitions})
    minute_expr = "IF(id % 50 = 0, NULL, 720 * (hash(id) % 100) + IF(id % 7 = 0, 1, 0))"
    df = generate_transactions(
        spark, 600, "IF(id % 5 = 0, nullif(id % 35, 0), 1)", minute=minute_expr
    )
    df = df.union(df.where("transaction_id % 11 = 0"))
    window_24h = (
        Window.partitionBy("customer_id_trans")
        .orderBy(unix_seconds("timestamp"))
        .rangeBetween(-86_400, 0)
    )
    expected_df = (
        df.dropna()
        .withColumn("recent", F.count("*").over(window_24h))
        .where(f"recent > {limit}")
        .drop("recent")
    )
    assert not expected_df.isEmpty()
    assert_same_rows(
        fraud.detect_high_velocity(df, FraudRules(velocity_limit=limit)), expected_df
    )

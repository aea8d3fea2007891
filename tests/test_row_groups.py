"""Test that no single task sorts or hashes an entire large Parquet row group, which a scan cannot split."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from ledgerlake.feeds import LOAD_TIME, TRANSACTIONS
from ledgerlake.queries.book import BatchDataset
from ledgerlake.queries.catalogue import QUERIES
from ledgerlake.sources import sizing
from tests.comparing import (
    as_arrow,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    to_sorted_tuples,
)
from tests.rows import parse_datetime, transaction, write_extracts

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
MAX_ROWS = 1000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(sizing, "MOST_ROWS_PER_TASK", MAX_ROWS)
    monkeypatch.setitem(sizing.LARGE_INPUT_DEFAULTS, MAX_PARTITION_BYTES_KEY, "1k")


def make_valid_transactions(count: int = 3 * MAX_ROWS) -> list[dict]:
    """Build valid transactions, each for a different customer."""
    return [transaction(f"N{i}", f"D{i}") for i in range(count)]


def assert_repartitioned_first(plans: list[str]) -> None:
    """Assert that the plans scanning the raw transactions contain no sort, aggregate or exchange."""
    scan_plans = [plan for plan in plans if "raw_transactions.parquet" in plan]
    assert scan_plans
    for plan in scan_plans:
        assert "Sort" not in plan and "Aggregate" not in plan and "Exchange" not in plan


@pytest.fixture
def run_divided(spark, tmp_path, configure, monkeypatch):
    """Return a function that runs a query on one row group of transactions and checks its write and result plans."""
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    def run_query(name: str, transactions: list[dict]) -> pa.Table:
        df = QUERIES[name](
            spark, write_extracts(tmp_path, raw_transactions=transactions)
        )
        assert_repartitioned_first([*plans, get_physical_plan(df)])
        return as_arrow(df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return run_query


def test_large_row_group_is_repartitioned_even_with_identical_rows(
    spark, tmp_path, configure
):
    configure({MAX_PARTITION_BYTES_KEY: "16m"})
    dataset = BatchDataset(
        spark,
        write_extracts(
            tmp_path,
            raw_transactions=[transaction()] * 5 * MAX_ROWS + [transaction(None)],
        ),
    )
    df = dataset.raw_divided(TRANSACTIONS)
    assert (
        df.select(spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
        <= MAX_ROWS
    )
    assert_same_rows(df, dataset.raw(TRANSACTIONS))


def test_small_row_groups_are_not_shuffled(spark, tmp_path, configure):
    dataset = BatchDataset(
        spark, write_extracts(tmp_path, raw_transactions=make_valid_transactions())
    )
    path = tmp_path / "raw_transactions.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=MAX_ROWS // 10)
    configure({MAX_PARTITION_BYTES_KEY: path.stat().st_size // 10})
    df = dataset.raw_divided(TRANSACTIONS)
    assert "Exchange" not in get_physical_plan(df) and df.inputFiles() == [
        path.as_uri()
    ]


def test_reads_empty_file(spark, tmp_path):
    assert (
        BatchDataset(spark, write_extracts(tmp_path)).raw_divided(TRANSACTIONS).count()
        == 0
    )


def test_invalid_row_at_both_ends_of_row_group_is_quarantined_once(run_divided):
    invalid_rows = [transaction(None, currency="usd")]
    quarantined = run_divided(
        "transaction_validation",
        invalid_rows + make_valid_transactions() + invalid_rows,
    )
    assert quarantined["reasons"].to_pylist() == ["missing_id,bad_currency"]


@pytest.mark.parametrize(
    ("name", "column"),
    [("layer_reconciliation", "silver_rows"), ("load_lateness", "row_count")],
)
def test_load_reports_count_distinct_rows_across_row_group(run_divided, name, column):
    assert run_divided(name, make_valid_transactions() * 2)[column].to_pylist() == [
        len(make_valid_transactions())
    ]


def test_audit_sample_uses_latest_versions_across_row_group(run_divided):
    corrected = [
        {**row, "amount": 20.0, LOAD_TIME: parse_datetime("2024-03-03 01:00")}
        for row in make_valid_transactions(1500)
    ]
    sample = run_divided("audit_sample", make_valid_transactions(1500) + corrected)
    assert (
        sample.select(["amount", "sample_weight"]).to_pylist()
        == [{"amount": 20.0, "sample_weight": 100.0}] * 15
    )


def test_outlier_detection_uses_history_across_row_group(run_divided):
    rows = make_valid_transactions()
    for i, amount in enumerate([10.0, 11.0, 9.0, 10.0, 12.0, 500.0]):
        rows.insert(i * 500, transaction(f"T{i}", amount=amount))
    assert run_divided("flag_amount_outlier", rows)["transaction_id"].to_pylist() == [
        "T5"
    ]


def test_double_charge_is_flagged_across_row_group_but_redelivery_is_not(run_divided):
    later_rows = [
        transaction("T1", loaded="2024-03-03 01:00"),
        transaction("T2", timestamp="01-03-2024 12:05"),
    ]
    flagged = run_divided(
        "flag_double_charges",
        [transaction("T1"), *make_valid_transactions(), *later_rows],
    )
    assert to_sorted_tuples(flagged) == [("T2", "C1", 10.0, "T1", 5)]


def test_velocity_window_counts_transactions_across_row_group(run_divided):
    rows = make_valid_transactions()
    for hour in range(6):
        rows.insert(
            hour * 500, transaction(f"T{hour}", timestamp=f"01-03-2024 0{hour}:00")
        )
    assert run_divided("flag_velocity_window", rows + rows[:1])[
        "transaction_id"
    ].to_pylist() == ["T5"]

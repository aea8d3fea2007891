"""Tests that task sizes stay bounded for large inputs, even when the session allows much larger partitions."""

from __future__ import annotations

import threading
from pathlib import Path

import pytest

from ledgerlake.feeds import LOCAL_LOAD_TIME
from ledgerlake.jobs import upkeep
from ledgerlake.queries.catalogue import QUERIES
from ledgerlake.session import (
    INITIAL_PARTITIONS_KEY,
    run_concurrently,
    shuffle_partitions,
)
from ledgerlake.sources import sizing
from tests.comparing import get_physical_plan

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SKEW_THRESHOLD_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"

SCANNING_QUERIES = [
    "approx_amount_percentiles",
    "monthly_folder_refresh",
    "drop_duplicate_rows",
    "transaction_validation",
    "audit_sample",
    "flag_after_contact_change",
    "flag_amount_outlier",
    "flag_double_charges",
    "flag_velocity_window",
]


@pytest.fixture
def large_input(spark, books, configure, monkeypatch) -> Path:
    """Return the typical dataset's transactions path, treated as a large input, with 1 GB session partition limits."""
    path = Path(books["typical"]) / "raw_transactions.parquet"
    num_partitions = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(
        sizing, "INPUT_BYTES_PER_PARTITION", path.stat().st_size // num_partitions
    )
    configure(
        {
            **sizing.LARGE_INPUT_DEFAULTS,
            INITIAL_PARTITIONS_KEY: 4,
            MAX_PARTITION_BYTES_KEY: "1g",
            ADVISORY_PARTITION_SIZE_KEY: "1g",
            SKEW_THRESHOLD_KEY: "1g",
        }
    )
    return path


@pytest.mark.parametrize("name", SCANNING_QUERIES)
def test_scan_is_split_despite_large_session_max_partition_bytes(
    spark, large_input, monkeypatch, name
):
    monkeypatch.setitem(
        sizing.LARGE_INPUT_DEFAULTS,
        MAX_PARTITION_BYTES_KEY,
        str(large_input.stat().st_size // 23 + 1),
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = f"split {name}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        QUERIES[name](spark, str(large_input.parent)).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert 23 in [
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ]


@pytest.mark.parametrize(
    ("own", "limited"),
    [
        ("128MB", "16m"),
        ("134217728b", "16m"),
        ("1g", "16m"),
        ("512k", "512k"),
        ("4096", "4096"),
    ],
)
def test_smaller_split_size_is_used_regardless_of_unit(
    spark, large_input, configure, own, limited
):
    configure({MAX_PARTITION_BYTES_KEY: own})
    sizing.tune_partitions_for_input(spark, str(large_input))
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == limited


def test_percentiles_query_prunes_unused_columns(spark, books):
    plan = get_physical_plan(
        QUERIES["approx_amount_percentiles"](spark, books["typical"])
    )
    assert "currency#" in plan and "timestamp#" not in plan and "status#" not in plan


def test_large_monthly_partition_is_written_by_multiple_tasks(
    spark, box, large_input, monkeypatch
):
    monkeypatch.setitem(sizing.LARGE_INPUT_DEFAULTS, ADVISORY_PARTITION_SIZE_KEY, "16k")
    sizing.tune_partitions_for_input(spark, str(large_input))
    timestamp_exprs = [
        f"TIMESTAMP '2024-03-01' AS {column}"
        for column in ("timestamp", LOCAL_LOAD_TIME)
    ]
    stored_df = upkeep.append_to_monthly_partitions(
        box.warehouse, spark.range(0, 40_000, 1, 4).selectExpr("id", *timestamp_exprs)
    ).read()
    assert stored_df.count() == 40_000 and len(stored_df.inputFiles()) == 4


def test_large_input_lowers_skew_join_threshold(spark, large_input):
    sizing.tune_partitions_for_input(spark, str(large_input))
    assert spark.conf.get(SKEW_THRESHOLD_KEY) == "48m"


def test_concurrent_tuning_uses_partition_count_of_larger_input(
    spark, large_input, monkeypatch
):
    first_read_done = threading.Event()
    larger_input_tuned = threading.Event()

    def get_partitions_with_delay(session):
        num_partitions = shuffle_partitions(session)
        if not first_read_done.is_set():
            first_read_done.set()
            larger_input_tuned.wait(1)
        return num_partitions

    def tune_larger_input():
        first_read_done.wait(10)
        sizing.tune_partitions_for_input(spark, "larger")
        larger_input_tuned.set()

    partitions_by_path = {"smaller": 20, "larger": 120}
    monkeypatch.setattr(
        sizing,
        "bytes_in",
        lambda _, path: partitions_by_path[path] * sizing.INPUT_BYTES_PER_PARTITION,
    )
    monkeypatch.setattr(sizing, "shuffle_partitions", get_partitions_with_delay)
    run_concurrently(
        spark,
        lambda: sizing.tune_partitions_for_input(spark, "smaller"),
        tune_larger_input,
    )
    assert shuffle_partitions(spark) == 120

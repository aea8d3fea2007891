"""Scalability tests: work is proportional to input size, shuffles are limited, and larger inputs use more tasks."""

from __future__ import annotations

from math import log
from pathlib import Path

import pytest

from ledgerlake.feeds import BRANCHES, CUSTOMERS, TRANSACTIONS
from ledgerlake.jobs import upkeep
from ledgerlake.models.transactions import with_deviation_features
from ledgerlake.plans.current import TRANSACTION_VERSIONING
from ledgerlake.plans.flags import to_flag_rows
from ledgerlake.plans.silver import clean_transactions
from ledgerlake.queries.catalogue import QUERIES
from ledgerlake.rules import VELOCITY
from ledgerlake.session import INITIAL_PARTITIONS_KEY
from ledgerlake.sources import sizing
from ledgerlake.sources.merging import ChangeLog
from ledgerlake.sources.warehouse import Table
from ledgerlake.streaming import holding
from ledgerlake.streaming.activity import CustomerSessions
from ledgerlake.streaming.alerts import VelocityAlerts
from ledgerlake.streaming.runner import append_to, await_termination
from tests.comparing import connect_duckdb, get_physical_plan, to_sorted_tuples
from tests.rows import (
    BronzeStreamSource,
    parse_datetime,
    make_branch,
    make_customer,
    make_bronze_df,
    table,
    transaction,
    write_extracts,
)

SIZED_QUERIES = [
    "fraud_model_scores",
    "approx_amount_percentiles",
    "monthly_folder_refresh",
    "drop_duplicate_rows",
    "customer_profile",
    "load_to_gold",
    "transaction_validation",
    "audit_sample",
    "flag_after_contact_change",
    "flag_amount_outlier",
    "flag_double_charges",
    "flag_velocity_window",
]


@pytest.mark.parametrize("name", SIZED_QUERIES)
def test_task_count_scales_with_input_size(spark, books, configure, monkeypatch, name):
    input_bytes = (Path(books["typical"]) / "raw_transactions.parquet").stat().st_size
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_PARTITION", input_bytes // 13 + 1)
    no_coalesce_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    configure(
        {**sizing.LARGE_INPUT_DEFAULTS, **no_coalesce_conf, INITIAL_PARTITIONS_KEY: 4}
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        QUERIES[name](spark, books["typical"]).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert 13 in [
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ]


def test_small_or_missing_input_leaves_session_config_unchanged(spark, tmp_path):
    (tmp_path / "small").write_bytes(b"0")
    original_conf = spark.conf.getAll
    for name in ("small", "missing"):
        sizing.tune_partitions_for_input(spark, str(tmp_path / name))
    assert spark.conf.getAll == original_conf


def test_deviation_features_use_single_join(spark):
    rows = [
        transaction("T1"),
        transaction("T2"),
        transaction("T3", timestamp="01-04-2024 12:00"),
    ]
    rows += [
        transaction("T4", branch="B2", timestamp=None),
        transaction("T5", branch=None),
        transaction("T6", None),
    ]
    features_df = with_deviation_features(
        TRANSACTION_VERSIONING.current(make_bronze_df(spark, TRANSACTIONS, rows))
    )
    assert get_physical_plan(features_df).count("Join") == 1
    expected_burst = pytest.approx(log(3 / (1 + 5 / 120)))
    assert to_sorted_tuples(
        features_df.select("transaction_id", "branch_rarity", "burst")
    ) == [
        ("T1", pytest.approx(log(2)), expected_burst),
        ("T2", pytest.approx(log(2)), expected_burst),
        ("T3", pytest.approx(log(2)), 0),
        ("T4", pytest.approx(log(4)), 0),
        ("T5", 0, expected_burst),
        ("T6", 0, 0),
    ]


def test_flag_merge_shuffles_once_and_writes_only_changed_cases(
    spark, box, monkeypatch
):
    plans, original_write = [], Table.write

    def spy_write(target_table, df):
        plans.append(get_physical_plan(df))
        return original_write(target_table, df)

    monkeypatch.setattr(Table, "write", spy_write)
    for run_date, ids in (
        ("2024-01-01", ["T1", "T2", "T2"]),
        ("2024-02-01", ["T2"]),
        ("2024-02-01", ["T2"]),
    ):
        flags_df = to_flag_rows(
            table(spark, transaction_id=ids), VELOCITY, parse_datetime(run_date)
        )
        cases = upkeep.merge_flag_cases(
            box.warehouse, flags_df, parse_datetime(run_date)
        )
    assert [plan.count("Exchange") for plan in plans] == [1, 1, 1]
    assert to_sorted_tuples(
        cases.table.read().select("batch_id", "transaction_id", "is_active")
    ) == [
        (0, "T1", True),
        (0, "T2", True),
        (1, "T1", False),
        (1, "T2", True),
    ]


def test_velocity_alerts_span_batches_without_per_window_state(spark, box, tmp_path):
    job = VelocityAlerts(box.warehouse, box.checkpoints)
    source = BronzeStreamSource(spark, TRANSACTIONS, tmp_path)
    await_termination(
        job.start(
            source.deliver(
                *[transaction(f"T{n}", timestamp="31-12-1969 06:00") for n in range(5)]
            )
        )
    )
    await_termination(
        job.start(source.deliver(transaction("T5", timestamp="01-01-1970 05:59")))
    )
    await_termination(
        query := job.start(
            source.deliver(transaction("T6", timestamp="01-01-1970 06:00"))
        )
    )
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "dedupe"
    ]
    assert to_sorted_tuples(job.read()) == [
        (
            "C1",
            parse_datetime("1969-12-31 06:00"),
            parse_datetime("1970-01-01 06:00"),
            6,
        )
    ]
    assert to_sorted_tuples(job.table.read().select("batch_id")) == [(1,)]


def test_revenue_cube_partitions_are_not_coalesced_before_expansion(spark, books):
    plan = get_physical_plan(QUERIES["revenue_cube"](spark, books["typical"]))
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_batch_merges_only_sessions_near_new_events(spark, box, tmp_path, monkeypatch):
    job = CustomerSessions(box.warehouse, box.checkpoints)
    source = BronzeStreamSource(spark, TRANSACTIONS, tmp_path)
    await_termination(
        job.start(
            source.deliver(
                transaction("T1"), transaction("T2", timestamp="09-03-2024 23:45")
            )
        )
    )
    merged_session_starts = []
    original_revise = ChangeLog.revise

    def spy_revise(change_log, batch_id, entries, revise_fn):
        merged_session_starts.extend(to_sorted_tuples(entries.select("session_start")))
        original_revise(change_log, batch_id, entries, revise_fn)

    monkeypatch.setattr(ChangeLog, "revise", spy_revise)
    await_termination(
        job.start(source.deliver(transaction("T3", timestamp="10-03-2024 00:15")))
    )
    assert merged_session_starts == [(parse_datetime("2024-03-09 23:45"),)]
    assert to_sorted_tuples(job.read().select("session_end", "transaction_count")) == [
        (parse_datetime("2024-03-01 12:00"), 1),
        (parse_datetime("2024-03-10 00:15"), 2),
    ]


def test_restarted_stream_restores_state_snapshot_without_changelog_replay(
    spark, box, tmp_path
):
    source = BronzeStreamSource(spark, TRANSACTIONS, tmp_path)
    cleaned_table = box.warehouse.table("silver", "cleaned")
    for _ in range(2):
        await_termination(
            append_to(
                cleaned_table,
                clean_transactions(source.deliver(transaction())),
                box.checkpoints,
            )
        )
    assert cleaned_table.read().count() == 1
    assert list(Path(box.checkpoints).rglob("2.zip")) and not list(
        Path(box.checkpoints).rglob("*.changelog")
    )


def test_digest_is_computed_only_for_held_transactions(
    spark, box, tmp_path_factory, monkeypatch
):
    ids_with_digest = []
    original_materialized = holding.materialized

    def spy_materialized(df):
        ids_with_digest.extend(
            to_sorted_tuples(df.where("digest IS NOT NULL").select("transaction_id"))
        )
        return original_materialized(df)

    monkeypatch.setattr(holding, "materialized", spy_materialized)
    sources = [
        BronzeStreamSource(spark, feed, tmp_path_factory.mktemp(feed.name))
        for feed in (TRANSACTIONS, CUSTOMERS, BRANCHES)
    ]
    batches = (
        [transaction("T1"), transaction("T2", "C2")],
        [make_customer()],
        [make_branch()],
    )
    job = holding.ReleasedTransactions(box.warehouse, box.checkpoints)
    await_termination(
        job.start(*[source.deliver(*rows) for source, rows in zip(sources, batches)])
    )
    assert ids_with_digest == [("T2",)]
    assert to_sorted_tuples(job.outcomes().select("transaction_id", "outcome")) == [
        ("T1", "direct"),
        ("T2", "held"),
    ]


def test_anomaly_scores_are_not_reshuffled_by_transaction_id(spark, books, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "hashpartitioning(transaction_id" not in get_physical_plan(
        QUERIES["pattern_anomaly_scores"](spark, books["typical"])
    )


def test_profile_adds_flags_without_materializing_or_reshuffling_current_transactions(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # The first version of T1 raises two flags, which are attributed by transaction ID to the second version's customer.
    rows = [
        transaction("T1", amount=20_000.0, transaction_type="suspicious"),
        transaction("T2"),
    ]
    rows += [
        transaction("T1", "C2", loaded="2024-03-03 01:00"),
        transaction("T3", "C2", "B2", channel="ATM"),
    ]
    customers = [make_customer(customer_id) for customer_id in ("C1", "C2", "C3")]
    branches = [make_branch(), make_branch("B2", location="Away")]
    data_dir = write_extracts(
        tmp_path, raw_transactions=rows, raw_customers=customers, raw_branches=branches
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))
    profiles_df = QUERIES["customer_profile"](spark, data_dir)
    assert len(set(checkpoint_dir.glob("*")) - paths_before) == 1
    shuffles = [
        line
        for line in get_physical_plan(profiles_df).splitlines()
        if "Exchange" in line
    ]
    assert sum("transaction_id" in line for line in shuffles) == 2
    assert to_sorted_tuples(
        profiles_df.select(
            "customer_id", "transaction_count", "total_spent", "flag_types"
        )
    ) == [
        ("C1", 1, 10.0, ""),
        ("C2", 2, 20.0, "new_geolocation,pattern_anomaly,unusual_amount"),
        ("C3", 0, None, ""),
    ]

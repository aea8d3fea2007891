"""Tests for streaming jobs with out-of-order data, restarts and failures."""

from __future__ import annotations

import random
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake.feeds import BRANCHES, CUSTOMERS, TRANSACTIONS
from ledgerlake.jobs import gold, silver
from ledgerlake.plans.current import CUSTOMER_VERSIONING, TRANSACTION_VERSIONING
from ledgerlake.plans.silver import clean_transactions
from ledgerlake.queries.statements import load_statement
from ledgerlake.sources.warehouse import Table
from ledgerlake.streaming import redelivery
from ledgerlake.streaming.activity import (
    HourlyChannelTotals,
    CustomerSessions,
    RowCounts,
)
from ledgerlake.streaming.alerts import (
    HighValueAlerts,
    PendingSettlements,
    VelocityAlerts,
)
from ledgerlake.streaming.holding import ReleasedTransactions
from ledgerlake.streaming.runner import (
    TriggerConfig,
    append_to,
    await_termination,
    running,
)
from ledgerlake.streaming.upserts import BranchDailyTotals, CurrentRows, CustomerHistory
from tests import awkward_book
from tests.comparing import assert_same_rows, connect_duckdb, to_sorted_tuples
from tests.rows import (
    BronzeStreamSource,
    parse_datetime,
    make_branch,
    make_customer,
    make_bronze_df,
    delete_last_commit,
    transaction,
)

STREAMING_JOBS = {
    "current_transactions": (
        TRANSACTIONS,
        partial(CurrentRows, versioning=TRANSACTION_VERSIONING),
    ),
    "current_customers": (
        CUSTOMERS,
        partial(CurrentRows, versioning=CUSTOMER_VERSIONING),
    ),
    "customer_history": (CUSTOMERS, CustomerHistory),
    "branch_daily_totals_merge": (TRANSACTIONS, BranchDailyTotals),
    "stream_row_count": (TRANSACTIONS, RowCounts),
    "stream_channel_hourly": (TRANSACTIONS, HourlyChannelTotals),
    "stream_customer_sessions": (TRANSACTIONS, CustomerSessions),
    "stream_velocity_alerts": (TRANSACTIONS, VelocityAlerts),
    "stream_high_value_alerts": (TRANSACTIONS, HighValueAlerts),
    "stream_pending_settlement": (TRANSACTIONS, PendingSettlements),
}


@pytest.fixture
def inbox(spark, tmp_path) -> BronzeStreamSource:
    return BronzeStreamSource(spark, TRANSACTIONS, tmp_path)


def count_removed_state_rows(query) -> int:
    """Wait for the query to terminate and return the number of rows evicted from its state store."""
    await_termination(query)
    return sum(
        state.numRowsRemoved
        for progress in query.recentProgress
        for state in progress.stateOperators
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_data_and_batch_replay_do_not_affect_results(
    spark, books, box, tmp_path, name
):
    feed, job_factory = STREAMING_JOBS[name]
    job = job_factory(box.warehouse, box.checkpoints)
    source = BronzeStreamSource(spark, feed, tmp_path)
    rng = random.Random(3)
    first_batch = []
    second_batch = []
    for row in awkward_book.extracts()[feed.folder]:
        in_first_batch = (
            row["extract_time_utc"] < parse_datetime("2024-07-01")
            if job.needs_loads_in_order
            else rng.random() < 0.5
        )
        (first_batch if in_first_batch else second_batch).append(row)

    await_termination(job.start(source.deliver(*first_batch)))
    await_termination(job.start(source.deliver(*second_batch)))
    delete_last_commit(box.checkpoints, job.table)
    await_termination(job.start(source.stream()))

    assert_same_rows(
        job.read(),
        connect_duckdb(books["awkward"]).sql(load_statement(name)).to_arrow_table(),
    )


def test_silver_deduplicates_across_restarts_and_appends_idempotently(box, inbox):
    table = box.warehouse.table("silver", "cleaned")

    def run_stream(stream_df):
        await_termination(
            append_to(table, clean_transactions(stream_df), box.checkpoints)
        )

    run_stream(
        inbox.deliver(
            transaction("T1"), transaction("T1"), transaction(None, amount=None)
        )
    )
    run_stream(
        inbox.deliver(
            transaction("T1"),
            transaction(None, amount=None),
            transaction("T0", loaded="2001-01-01"),
        )
    )
    delete_last_commit(box.checkpoints, table)
    run_stream(inbox.stream())
    assert to_sorted_tuples(table.read().select("transaction_id")) == [
        ("T0",),
        ("T1",),
        (None,),
    ]


def test_silver_keeps_late_rows_in_small_out_of_order_batches(spark, box, inbox):
    rows = awkward_book.extracts()[TRANSACTIONS.folder]
    table = box.warehouse.table("silver", "cleaned")
    batches = [
        rows[0::3],
        rows[1::3],
        rows[2::3],
        [transaction("backfilled", loaded="1999-01-01")],
    ]
    for batch in batches:
        inbox.deliver(*batch)
    query = append_to(
        table,
        clean_transactions(inbox.stream(**TriggerConfig(batch_bytes=1).read_options)),
        box.checkpoints,
    )
    await_termination(query)
    assert len(query.recentProgress) >= len(batches)
    assert (
        table.read().count()
        == make_bronze_df(spark, TRANSACTIONS, rows).distinct().count() + 1
    )
    assert (
        clean_transactions(make_bronze_df(spark, TRANSACTIONS, rows + batches[-1]))
        .exceptAll(table.read())
        .isEmpty()
    )


def test_rows_with_similar_string_representations_have_distinct_hashes(box, inbox):
    id_pairs = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("-", None),
        ("ab", "c"),
        ("a", "bc"),
        ("1:a", ""),
    ]
    rows = [transaction(*pair) for pair in id_pairs]
    rows += [transaction(loaded=f"2024-03-02 01:00:00.00000{n}") for n in (1, 2)]
    table = box.warehouse.table("silver", "cleaned")
    await_termination(
        append_to(
            table, clean_transactions(inbox.deliver(*rows, *rows)), box.checkpoints
        )
    )
    assert table.read().count() == len(rows)


@pytest.mark.parametrize(
    ("clean", "copy"),
    [
        (
            redelivery.first_deliveries,
            transaction("T1", amount=None, loaded="2024-05-01"),
        ),
        (partial(clean_transactions, fill=True), transaction("T1", amount=0.0)),
    ],
    ids=["across loads", "filled"],
)
def test_duplicate_in_later_batch_is_dropped_even_on_replay(box, inbox, clean, copy):
    table = box.warehouse.table("silver", "kept")
    for rows in ([transaction("T1", amount=None)], [copy, transaction("T2")]):
        await_termination(
            append_to(table, clean(inbox.deliver(*rows)), box.checkpoints)
        )
    delete_last_commit(box.checkpoints, table)
    await_termination(
        append_to(table, clean(inbox.deliver(transaction("T3"))), box.checkpoints)
    )
    assert to_sorted_tuples(table.read().select("transaction_id")) == [
        ("T1",),
        ("T2",),
        ("T3",),
    ]


def test_live_flags_are_emitted_exactly_once_across_batches_and_replay(
    spark, box, inbox
):
    for feed, row in ((CUSTOMERS, make_customer()), (BRANCHES, make_branch())):
        silver.table(box.warehouse, feed).write(
            silver.clean(make_bronze_df(spark, feed, [row]), feed)
        )
    flags_table = gold.table(box.warehouse, gold.LIVE_FLAGS_TABLE)
    for transaction_id in ("T1", "T2"):
        stream_df = inbox.deliver(
            transaction(transaction_id, amount=20_000.0),
            transaction(f"small {transaction_id}"),
        )
        await_termination(
            append_to(
                silver.table(box.warehouse, TRANSACTIONS),
                clean_transactions(stream_df),
                box.checkpoints,
            )
        )
        await_termination(gold.start_flagging(box.warehouse, box.checkpoints))
    delete_last_commit(box.checkpoints, flags_table)
    await_termination(gold.start_flagging(box.warehouse, box.checkpoints))
    assert to_sorted_tuples(flags_table.read().select("transaction_id", "flag_id")) == [
        ("T1", "F1001"),
        ("T2", "F1001"),
    ]


def test_held_transaction_is_released_once_when_its_dimensions_arrive(
    spark, box, tmp_path_factory
):
    job = ReleasedTransactions(box.warehouse, box.checkpoints)
    sources = [
        BronzeStreamSource(spark, feed, tmp_path_factory.mktemp(feed.name))
        for feed in (TRANSACTIONS, CUSTOMERS, BRANCHES)
    ]

    def run_and_delete_commit(load_date, *rows_per_feed):
        batches = [
            [{**row, "extract_time_utc": parse_datetime(load_date)} for row in rows]
            for rows in rows_per_feed
        ]
        await_termination(
            job.start(
                *[source.deliver(*rows) for source, rows in zip(sources, batches)]
            )
        )
        delete_last_commit(box.checkpoints, job.table)

    unmatched_rows = [
        transaction("T2", "C2", "B2"),
        transaction("T2", "C2", "B2"),
        transaction("T3", None),
    ]
    run_and_delete_commit(
        "2024-01-01",
        [transaction("T1"), *unmatched_rows],
        [make_customer("C1"), make_customer(None)],
        [make_branch("B1")],
    )
    run_and_delete_commit("2024-01-02", [], [make_customer("C2")], [])
    run_and_delete_commit(
        "2024-01-03",
        [],
        [make_customer("C1"), make_customer("C2")],
        [make_branch("B2")],
    )
    await_termination(job.start(*[source.stream() for source in sources]))
    assert to_sorted_tuples(job.table.read().select("transaction_id", "batch_id")) == [
        ("T1", 0),
        ("T2", 2),
    ]
    assert to_sorted_tuples(
        job.outcomes().select("transaction_id", "released_at", "outcome")
    ) == [
        ("T1", parse_datetime("2024-01-01"), "direct"),
        ("T2", parse_datetime("2024-01-03"), "released"),
        ("T3", None, "held"),
    ]


def test_totals_add_and_retract_extreme_amounts_without_precision_loss(box, inbox):
    job = BranchDailyTotals(box.warehouse, box.checkpoints)
    day = parse_datetime("2024-03-01").date()
    await_termination(
        job.start(
            inbox.deliver(
                *[
                    transaction(f"T{i}", amount=amount)
                    for i, amount in enumerate((0.07, 1e30, -1.7e308))
                ]
            )
        )
    )
    assert to_sorted_tuples(job.read()) == [("B1", day, 3, pytest.approx(-1.7e308))]
    await_termination(
        job.start(inbox.deliver(transaction("T2", amount=None, loaded="2024-03-03")))
    )
    assert to_sorted_tuples(job.read()) == [("B1", day, 3, pytest.approx(1e30))]
    await_termination(
        job.start(
            inbox.deliver(
                transaction("T1", branch="B2", amount=1e-20, loaded="2024-03-04")
            )
        )
    )
    assert to_sorted_tuples(job.read()) == [
        ("B1", day, 2, 0.07),
        ("B2", day, 1, pytest.approx(1e-20, abs=1e-30)),
    ]


@pytest.mark.parametrize("failing_write", [0, 1], ids=["counted versions", "totals"])
def test_totals_recover_from_partial_overwrite(box, inbox, monkeypatch, failing_write):
    job = BranchDailyTotals(box.warehouse, box.checkpoints)
    await_termination(
        job.start(
            inbox.deliver(
                transaction("T1"),
                transaction("T2", amount=1e15, timestamp="01-01-2024 10:00"),
            )
        )
    )

    original_write = Table.write
    call_counter = count()

    def flaky_write(table, df, mode="overwrite"):
        if next(call_counter) == failing_write:
            original_write(table, df.limit(1), mode)
            raise OSError(
                "lost when only some of a partition's files had been moved in"
            )
        return original_write(table, df, mode)

    monkeypatch.setattr(Table, "write", flaky_write)
    with pytest.raises(StreamingQueryException):
        await_termination(
            job.start(
                inbox.deliver(
                    transaction("T2", amount=0.07, loaded="2024-03-03"),
                    transaction("T3"),
                )
            )
        )
    await_termination(job.start(inbox.deliver(transaction("T1"))))

    assert to_sorted_tuples(job.read()) == [
        ("B1", parse_datetime("2024-03-01").date(), 3, 20.07)
    ]


def test_late_update_turns_unchanged_record_into_new_history_version(
    spark, box, tmp_path
):
    job = CustomerHistory(box.warehouse, box.checkpoints)
    source = BronzeStreamSource(spark, CUSTOMERS, tmp_path)
    await_termination(
        job.start(
            source.deliver(
                make_customer(last_update="01-01-2024 00:00"),
                make_customer(last_update="01-03-2024 00:00"),
            )
        )
    )
    assert job.read().count() == 1

    await_termination(
        job.start(
            source.deliver(
                make_customer(credit_score=500, last_update="01-02-2024 00:00")
            )
        )
    )
    assert to_sorted_tuples(
        job.read().select("version_no", "credit_score", "valid_to")
    ) == [
        (1, 700, parse_datetime("2024-02-01")),
        (2, 500, parse_datetime("2024-03-01")),
        (3, 700, None),
    ]


def test_late_event_merges_sessions_across_month_boundary(box, inbox):
    job = CustomerSessions(box.warehouse, box.checkpoints)
    initial_rows = [
        transaction("T1", timestamp="29-02-2024 23:40"),
        transaction("T2", timestamp="01-03-2024 00:40"),
    ]
    await_termination(job.start(inbox.deliver(*initial_rows)))
    assert job.read().count() == 2

    await_termination(
        job.start(inbox.deliver(transaction("T3", timestamp="01-03-2024 00:10")))
    )
    assert to_sorted_tuples(job.read()) == [
        (
            "C1",
            parse_datetime("2024-02-29 23:40"),
            parse_datetime("2024-03-01 00:40"),
            3,
        )
    ]


def test_sessions_merge_when_gap_does_not_evenly_divide_a_day(box, inbox):
    job = CustomerSessions(box.warehouse, box.checkpoints, gap_minutes=47)
    await_termination(
        job.start(inbox.deliver(transaction("T1", timestamp="01-03-2024 00:48")))
    )
    midnight_rows = [
        transaction("T2", timestamp="29-02-2024 23:59"),
        transaction("T3", timestamp="01-03-2024 00:01"),
    ]
    await_termination(job.start(inbox.deliver(*midnight_rows)))
    assert to_sorted_tuples(job.read()) == [
        (
            "C1",
            parse_datetime("2024-02-29 23:59"),
            parse_datetime("2024-03-01 00:48"),
            3,
        )
    ]


def test_settlement_can_arrive_in_earlier_batch_than_pending_row(box, inbox):
    job = PendingSettlements(box.warehouse, box.checkpoints)
    await_termination(
        job.start(
            inbox.deliver(
                transaction("T1", status="failed"),
                transaction("T2", loaded="2024-03-01"),
            )
        )
    )
    await_termination(
        job.start(
            inbox.deliver(
                transaction("T1", status="pending"), transaction("T2", status="pending")
            )
        )
    )
    assert to_sorted_tuples(job.read().select("transaction_id", "outcome")) == [
        ("T1", "failed"),
        ("T2", "waiting"),
    ]

    await_termination(
        job.start(inbox.deliver(transaction(None, status=None, loaded="2024-04-01")))
    )
    assert to_sorted_tuples(job.read().select("transaction_id", "outcome")) == [
        ("T1", "failed"),
        ("T2", "overdue"),
    ]


def test_bounded_deduplication_keeps_row_at_lateness_limit_then_evicts_state(
    box, inbox
):
    deduplicated_table = box.warehouse.table("silver", "kept")

    def run_and_count_evictions(*rows):
        return count_removed_state_rows(
            append_to(
                deduplicated_table,
                redelivery.deduplicate_on_time_records(inbox.deliver(*rows)),
                box.checkpoints,
            )
        )

    cutoff = "2024-03-08 12:00"
    assert (
        run_and_count_evictions(
            transaction("T1"),
            transaction("T2", timestamp="08-03-2024 12:00", loaded=cutoff),
        )
        == 0
    )
    assert (
        run_and_count_evictions(
            transaction("T1", loaded=cutoff), transaction("T3", loaded=cutoff)
        )
        == 0
    )
    make_april_row = partial(transaction, loaded="2024-04-01")
    assert (
        run_and_count_evictions(
            make_april_row("T4"), make_april_row("T5", timestamp="01-04-2024 00:00")
        )
        == 3
    )
    assert to_sorted_tuples(deduplicated_table.read().select("transaction_id")) == [
        ("T1",),
        ("T2",),
        ("T3",),
        ("T5",),
    ]

    rejected_table = box.warehouse.table("silver", "aside")
    await_termination(
        append_to(
            rejected_table,
            redelivery.get_rejected_records(
                inbox.deliver(transaction("T6", timestamp=None))
            ),
            box.checkpoints,
        )
    )
    assert to_sorted_tuples(rejected_table.read().select("transaction_id")) == [
        ("T4",),
        ("T6",),
    ]


def test_row_counts_start_at_zero(box, inbox):
    job = RowCounts(box.warehouse, box.checkpoints)
    await_termination(job.start(inbox.stream()))
    assert to_sorted_tuples(job.read()) == [(0, 0, 0)]


def test_query_failure_stops_all_streams(spark, box, inbox):
    def start_long_running_query():
        return (
            inbox.stream()
            .writeStream.format("noop")
            .option("checkpointLocation", box.checkpoints)
            .start()
        )

    def start_failing_query():
        stream_df = inbox.deliver(transaction()).selectExpr(
            "int(raise_error(status)) AS never"
        )
        return append_to(
            box.warehouse.table("silver", "broken"), stream_df, box.checkpoints
        )

    with pytest.raises(StreamingQueryException), running(
        start_long_running_query, start_failing_query
    ) as queries:
        await_termination(*queries)
    assert spark.streams.active == []

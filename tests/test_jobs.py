"""Tests for medallion layer loads and maintenance jobs, including reruns and failure recovery."""

from __future__ import annotations

import os
from dataclasses import replace
from itertools import product
from pathlib import Path

import pytest

from ledgerlake import cli
from ledgerlake.feeds import BRANCHES, CUSTOMERS, TRANSACTIONS
from ledgerlake.jobs import (
    bronze,
    gold,
    inventory,
    medallion,
    quarantine,
    repair,
    silver,
    upkeep,
)
from ledgerlake.operators.cleaning import convert_to_timezone
from ledgerlake.plans.flags import to_flag_rows
from ledgerlake.queries.book import BatchDataset
from ledgerlake.queries.statements import load_statement
from ledgerlake.rules import VELOCITY
from ledgerlake.sources.landing import read_feed
from ledgerlake.sources.warehouse import Table, Warehouse
from ledgerlake.streaming.runner import process_all_available, await_termination
from tests.comparing import assert_same_rows, connect_duckdb, to_sorted_tuples
from tests.rows import (
    parse_datetime,
    make_customer,
    make_bronze_df,
    delete_last_commit,
    table,
    transaction,
)

CLOCK = parse_datetime("2024-03-31 06:00")

# One synthetic CSV record per feed.
RECORDS = {
    "customers": 'C1,Ada Sample,ada@bank.example,555-0100,"1 A St, Bex, AV 01970",550,01-01-2022,01-01-2024 00:00',
    "transactions": "T1,C1,B1,Web,payment,20000,USD,01-03-2024 12:00,completed",
    "branches": "B1,Central,usual_location,UTC",
}


def write_landing_files(
    landing: str, name: str = "first.csv", **records: str
) -> list[Path]:
    paths = [Path(landing) / f"raw_{feed}" / name for feed in records]
    for path, record in zip(paths, records.values()):
        path.write_text(f"header\n{record}\n")
    return paths


def sizes(warehouse: Warehouse) -> list[int]:
    counts = dict(to_sorted_tuples(inventory.row_counts(medallion.tables(warehouse))))
    return [counts[layer_table.name] for layer_table in medallion.tables(warehouse)]


@pytest.mark.parametrize(
    "settings", [{"file_format": "orc"}, {"location": None}], ids=["orc", "managed"]
)
def test_run_ingests_only_new_files_regardless_of_modification_time(box, settings):
    warehouse = replace(
        box.warehouse, prefix=box.warehouse.prefix + "other_", **settings
    )
    write_landing_files(box.landing, **RECORDS)
    medallion.run(warehouse, box.landing, box.checkpoints, CLOCK)
    assert sizes(warehouse) == [1, 1, 1, 1, 1, 1, 1, 2, 1, 1]

    [late_file] = write_landing_files(
        box.landing,
        "late.csv",
        transactions=RECORDS["transactions"].replace("T1", "T2"),
    )
    os.utime(late_file, (1e9, 1e9))
    medallion.run(warehouse, box.landing, box.checkpoints, CLOCK)
    assert sizes(warehouse) == [1, 2, 1, 1, 2, 1, 2, 2, 2, 1]


def test_gold_load_appends_or_overwrites_full_result(box):
    write_landing_files(box.landing, **RECORDS)
    medallion.run(box.warehouse, box.landing, box.checkpoints, CLOCK)

    gold.load(box.warehouse, CLOCK, "append")
    assert sizes(box.warehouse)[6:] == [2, 4, 2, 2]
    assert to_sorted_tuples(
        gold.table(box.warehouse, gold.REPORT_TABLE).read().select("total_spent")
    ) == [(20000,), (20000,)]
    gold.load(box.warehouse, CLOCK, "overwrite")
    assert sizes(box.warehouse)[6:] == [1, 2, 1, 1]


def test_cli_commands_discover_existing_tables_from_warehouse_location(spark, tmp_path):
    landing_arg = f"--landing={tmp_path}/landing"
    checkpoints_arg = f"--checkpoints={tmp_path}/checkpoints"

    def run_command(command: str, *options: str) -> None:
        # A unique prefix gives each command an empty catalog, simulating a new process.
        cli.main(
            [
                command,
                *options,
                f"--location={tmp_path}/it's here",
                f"--prefix=cli_{command}_",
            ]
        )

    run_command("setup", landing_arg)
    write_landing_files(f"{tmp_path}/landing", **RECORDS)
    run_command("bronze", landing_arg, checkpoints_arg, "--clock=2024-03-31T06:00")
    run_command("silver", checkpoints_arg)
    run_command("gold", "--clock=2024-03-31T06:00")
    run_command("maintain", "high_value_alerts", "current_customers", checkpoints_arg)

    assert to_sorted_tuples(spark.table("cli_gold_gold.gold_fraud_flags")) == [
        ("F1001", "T1", "unusual_amount", 0.75, CLOCK)
    ]
    assert to_sorted_tuples(spark.table("cli_maintain_gold.high_value_alerts")) == [
        ("C1", CLOCK, 20000, 1)
    ]


def test_run_reads_rules_and_timezone_from_cli_args(spark, box, tmp_path):
    write_landing_files(box.landing, **RECORDS)
    storage_args = [
        f"--landing={box.landing}",
        f"--checkpoints={box.checkpoints}",
        f"--location={tmp_path}",
        "--prefix=own_",
    ]
    rule_args = [
        "--amount-limit=20000",
        "--watched-names",
        "Ada Sample",
        "Bo Other",
        "--credit-risk-score=550",
    ]
    cli.main(
        [
            "run",
            *storage_args,
            *rule_args,
            "--zone=Europe/Berlin",
            "--clock=2024-03-31T06:00",
        ]
    )
    assert to_sorted_tuples(
        spark.table("own_gold.gold_fraud_flags").select("flag_type")
    ) == [("watchlist_match",)]
    assert to_sorted_tuples(
        spark.table("own_gold.gold_customer_segments").select("segment_name")
    ) == [("High_Value",)]
    assert to_sorted_tuples(
        spark.table("own_silver.silver_branches").select("extract_time_ist")
    ) == [(parse_datetime("2024-03-31 08:00"),)]


def test_convert_to_timezone_accepts_custom_column_and_timezone(spark):
    df = spark.sql("SELECT TIMESTAMP '2024-07-01 02:00' AS seen")
    converted_df = convert_to_timezone(df, "seen", "America/New_York", "local")
    assert (converted_df.columns, to_sorted_tuples(converted_df)) == (
        ["local"],
        [(parse_datetime("2024-06-30 22:00"),)],
    )


def test_run_recovers_from_four_crashed_streams_without_data_loss_or_duplicates(box):
    write_landing_files(box.landing, **RECORDS)
    medallion.run(box.warehouse, box.landing, box.checkpoints, CLOCK)
    write_landing_files(
        box.landing,
        "second.csv",
        **{feed: record.replace("1,", "2,") for feed, record in RECORDS.items()},
    )
    bronze.load(box.warehouse, box.landing, box.checkpoints, CLOCK)
    silver.load(box.warehouse, box.checkpoints)
    for layer, feed in product((bronze, silver), (CUSTOMERS, TRANSACTIONS)):
        delete_last_commit(box.checkpoints, layer.table(box.warehouse, feed))
    medallion.run(box.warehouse, box.landing, box.checkpoints, CLOCK)
    assert sizes(box.warehouse) == [2, 2, 2, 2, 2, 2, 2, 4, 2, 2]


def test_continuous_feed_is_idempotent_after_lost_commits_and_blocks_batch_runs(
    spark, box
):
    first_record = RECORDS["transactions"]
    for index, lines in enumerate(
        (first_record, f"{first_record}\n{first_record.replace('T1', 'T2')}")
    ):
        write_landing_files(box.landing, f"{index}.csv", transactions=lines)
        with medallion.run_transaction_streams(
            box.warehouse, box.landing, box.checkpoints, "100 milliseconds"
        ) as streams:
            process_all_available(*streams)
        for layer in (bronze, silver):
            delete_last_commit(
                box.checkpoints, layer.table(box.warehouse, TRANSACTIONS)
            )
    assert [
        layer.table(box.warehouse, TRANSACTIONS).read().count()
        for layer in (bronze, silver)
    ] == [3, 2]
    with pytest.raises(ValueError, match="filled by the continuous feed"):
        medallion.run(box.warehouse, box.landing, box.checkpoints, CLOCK)


def test_ingested_files_can_be_archived(box, configure, tmp_path):
    configure({"spark.sql.streaming.fileSource.cleaner.numThreads": 0})
    for name in ("first.csv", "second.csv"):
        write_landing_files(box.landing, name, transactions=RECORDS["transactions"])
        await_termination(
            bronze.start_feed(
                box.warehouse,
                TRANSACTIONS,
                box.landing,
                box.checkpoints,
                archive=str(tmp_path),
            )
        )
    assert bronze.table(box.warehouse, TRANSACTIONS).read().count() == 2
    assert list(tmp_path.rglob("first.csv")) and not list(
        Path(box.landing).rglob("first.csv")
    )


def test_split_file_read_skips_header_once_and_keeps_tab_only_lines(
    spark, box, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 100,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    lines = [f"B{number}" for number in range(200)] + ["\t", " \t "]
    for name in ("a.csv", "b.csv"):
        write_landing_files(box.landing, name, branches="\n".join([*lines, "", "  "]))
    assert sorted(
        row.branch_id for row in read_feed(spark, box.landing, BRANCHES).collect()
    ) == sorted(lines * 2)


def test_repair_recovers_from_failure_and_is_idempotent_after_later_runs(
    box, monkeypatch
):
    def write_csv(feed, name, columns, *lines):
        (Path(box.landing) / feed.folder / name).write_text(
            "\n".join([",".join(columns), *lines])
        )

    def read_transactions(layer):
        return to_sorted_tuples(
            layer.table(box.warehouse, TRANSACTIONS)
            .read()
            .select("transaction_id", "customer_id_trans")
        )

    job_args = (box.warehouse, box.landing, box.checkpoints)
    columns = TRANSACTIONS.columns
    write_landing_files(box.landing, **RECORDS)
    write_csv(TRANSACTIONS, "sound.csv", columns, "T2,B1,C1")
    write_csv(
        TRANSACTIONS,
        "swapped.csv",
        [columns[0], columns[2], columns[1], *columns[3:]],
        "T2,B1,C1",
        "T2,B1,C1",
    )
    write_csv(BRANCHES, "swapped.csv", reversed(BRANCHES.columns), "UTC,Bex,Quay,B2")
    medallion.run(*job_args, CLOCK)
    original_contents = {
        path: path.read_bytes() for path in Path(box.landing).rglob("*.csv")
    }

    def failing_write(target_table, df, mode="overwrite", original_write=Table.write):
        if target_table.name != "bronze_transactions":
            return original_write(target_table, df, mode)
        original_write(target_table, df.limit(0), mode)
        raise OSError(
            "lost between removing the table's files and moving the new ones in"
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "write", failing_write)
        repair.repair_misread_files(*job_args)
    with pytest.raises(RuntimeError, match="interrupted"):
        medallion.run(*job_args)
    repair.repair_misread_files(*job_args)
    assert to_sorted_tuples(
        bronze.table(box.warehouse, TRANSACTIONS)
        .read()
        .select("extract_time_utc")
        .distinct()
    ) == [(CLOCK,)]

    write_csv(TRANSACTIONS, "later.csv", columns, "T3,C1,B2")
    medallion.run(*job_args)
    delete_last_commit(box.checkpoints, bronze.table(box.warehouse, TRANSACTIONS))
    repair.repair_misread_files(*job_args)
    assert read_transactions(bronze) == [
        ("T1", "C1"),
        ("T2", "B1"),
        ("T2", "C1"),
        ("T2", "C1"),
        ("T3", "C1"),
    ]
    assert read_transactions(silver) == [
        ("T1", "C1"),
        ("T2", "B1"),
        ("T2", "C1"),
        ("T3", "C1"),
    ]
    report_df = gold.table(box.warehouse, gold.REPORT_TABLE).read()
    assert to_sorted_tuples(report_df.select("branch_name", "channel")) == [
        ("Central", "web"),
        ("Central", None),
        ("Quay", None),
    ]
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )


def test_query_command_writes_result(spark, books, tmp_path):
    cli.main(
        [
            "query",
            "channel_metrics",
            f"--data={books['typical']}",
            f"--output={tmp_path}/result",
        ]
    )
    expected = (
        connect_duckdb(books["typical"])
        .sql(load_statement("channel_metrics"))
        .to_arrow_table()
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_monthly_refresh_is_append_only_and_idempotent(spark, box):
    def append_rows(*rows):
        return upkeep.append_to_monthly_partitions(
            box.warehouse,
            silver.clean(make_bronze_df(spark, TRANSACTIONS, rows), TRANSACTIONS),
        ).read()

    files_before = set(
        append_rows(
            transaction("T1", timestamp="01-01-2024 10:00"), transaction("T2")
        ).inputFiles()
    )
    duplicates_after_cleaning = [
        transaction("T3", channel=channel, loaded="2024-04-01")
        for channel in ("Web", "WEB")
    ]
    new_rows = [
        *duplicates_after_cleaning,
        transaction("T4", timestamp="soon", loaded="2024-04-01"),
    ]
    files_after = set(append_rows(*new_rows).inputFiles())
    rerun_df = append_rows(*new_rows)

    assert files_before < files_after == set(rerun_df.inputFiles())
    assert not any("2024-01" in path for path in files_after - files_before)
    assert to_sorted_tuples(rerun_df.groupBy("transaction_month").count()) == [
        ("2024-01", 1),
        ("2024-03", 3),
        ("unknown", 1),
    ]


def test_replaying_any_run_leaves_flag_cases_unchanged(spark, box):
    first_run_time = parse_datetime("2024-01-01")
    second_run_time = parse_datetime("2024-02-01")

    def merge_flags(run_time, *ids):
        flags_df = to_flag_rows(table(spark, transaction_id=ids), VELOCITY, run_time)
        cases_df = upkeep.merge_flag_cases(box.warehouse, flags_df, run_time).read()
        return to_sorted_tuples(
            cases_df.select(
                "transaction_id", "first_flagged_at", "last_flagged_at", "is_active"
            )
        )

    merge_flags(first_run_time, "closed", "renewed", "renewed", None)
    cases = merge_flags(second_run_time, "renewed", "opened")
    assert cases == [
        ("closed", first_run_time, first_run_time, False),
        ("opened", second_run_time, second_run_time, True),
        ("renewed", first_run_time, second_run_time, True),
    ]
    assert (
        merge_flags(second_run_time, "renewed", "opened")
        == merge_flags(first_run_time, "closed", "renewed")
        == cases
    )


def test_snapshot_overwrites_only_its_date_partition_even_when_empty(spark, box):
    empty_transactions_df = silver.clean(
        make_bronze_df(spark, TRANSACTIONS, []), TRANSACTIONS
    )
    april = parse_datetime("2024-04-01 06:00")
    may = parse_datetime("2024-05-01 06:00")

    def write_snapshots(snapshot_times, *ids):
        risky_customers_df = silver.clean(
            make_bronze_df(
                spark,
                CUSTOMERS,
                [make_customer(customer_id, credit_score=400) for customer_id in ids],
            ),
            CUSTOMERS,
        )
        snapshots_df = upkeep.snapshot_segments(
            box.warehouse, empty_transactions_df, risky_customers_df, snapshot_times
        ).read()
        return to_sorted_tuples(snapshots_df.select("snapshot_date", "customer_id"))

    write_snapshots([april, may], "C1")
    assert write_snapshots([may], "C2") == [(april.date(), "C1"), (may.date(), "C2")]
    assert write_snapshots([april]) == [(may.date(), "C2")]


def test_every_distinct_transaction_is_either_valid_or_quarantined(spark, books, box):
    raw_df = BatchDataset(spark, books["awkward"]).raw(TRANSACTIONS)
    quarantined_df = quarantine.quarantine_invalid_transactions(
        box.warehouse, raw_df
    ).read()
    assert_same_rows(
        quarantine.valid_transactions_table(box.warehouse)
        .read()
        .union(quarantined_df.drop("reasons")),
        raw_df.distinct(),
    )


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    warehouse = Warehouse(spark, location=os.path.relpath(tmp_path), prefix="relative_")
    warehouse.create_layers()
    warehouse.table("gold", "numbers").write(spark.range(3))
    assert spark.read.parquet(f"{tmp_path}/gold/numbers").count() == 3


def test_table_write_rejects_mismatched_columns_and_unsupported_modes(spark, box):
    bronze.create_tables(box.warehouse)
    branches_table = bronze.table(box.warehouse, BRANCHES)
    with pytest.raises(ValueError, match="has the columns"):
        branches_table.write(make_bronze_df(spark, CUSTOMERS, []))
    with pytest.raises(ValueError, match="write mode"):
        branches_table.write(make_bronze_df(spark, BRANCHES, []), "ignore")

"""Queries for warehouse setup, bronze ingestion and end-to-end runs from landing files to gold."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlake.feeds import (
    BRANCHES,
    CUSTOMERS,
    FEEDS,
    LOAD_TIME,
    LOCAL_LOAD_TIME,
    TRANSACTIONS,
    Feed,
)
from ledgerlake.jobs import bronze, gold, inventory, medallion, repair, silver
from ledgerlake.operators.joins import union_all
from ledgerlake.plans.rule_changes import compare_rule_hits, count_rule_hits
from ledgerlake.queries.book import MID_YEAR, YEAR_END, BatchDataset, Sandbox
from ledgerlake.rules import FraudRules, SegmentRules, Settings
from ledgerlake.session import run_concurrently
from ledgerlake.sources.folders import materialize
from ledgerlake.sources.landing import restore_files
from ledgerlake.streaming.runner import process_all_available, await_termination

POLLING_INTERVAL = "200 milliseconds"


def layer_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze schemas and row counts after setup, a load and a repeated setup that preserves both."""
    dataset = BatchDataset(spark, data_dir)
    warehouse = Sandbox.create(spark, with_layers=False).warehouse
    bronze.create_tables(warehouse)
    run_concurrently(
        spark,
        *[
            partial(bronze.table(warehouse, feed).write, dataset.raw(feed), "append")
            for feed in FEEDS
        ],
    )
    bronze.create_tables(warehouse)
    return union_all(
        inventory.describe_columns(bronze.table(warehouse, feed)) for feed in FEEDS
    )


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer landing files into bronze."""
    return _stream_to_bronze(spark, data_dir, CUSTOMERS)


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction landing files into bronze."""
    return _stream_to_bronze(spark, data_dir, TRANSACTIONS)


def bronze_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the branch landing files into bronze in a single batch."""
    sandbox = Sandbox.create(spark)
    restore_files(
        BatchDataset(spark, data_dir).landing_lines(), sandbox.landing, [BRANCHES]
    )
    return bronze.load_branches(sandbox.warehouse, sandbox.landing, YEAR_END).read()


def load_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per bronze table and load timestamp after two runs with new files and one without."""
    sandbox = Sandbox.create(spark)
    load_bronze = partial(
        bronze.load, sandbox.warehouse, sandbox.landing, sandbox.checkpoints
    )
    for batch_df, load_time in zip(
        _split_lines_by_date(spark, data_dir, f"{MID_YEAR:%Y%m%d}"),
        (MID_YEAR, YEAR_END),
    ):
        restore_files(batch_df, sandbox.landing)
        load_bronze(load_time)
    load_bronze(YEAR_END.replace(day=2))
    return union_all(
        inventory.count_rows_by(bronze.table(sandbox.warehouse, feed), LOAD_TIME)
        for feed in FEEDS
    )


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on all landing files and return the gold report."""
    sandbox = Sandbox.create(spark, with_layers=False)
    restore_files(BatchDataset(spark, data_dir).landing_lines(), sandbox.landing)
    medallion.run(sandbox.warehouse, sandbox.landing, sandbox.checkpoints, YEAR_END)
    return gold.table(sandbox.warehouse, gold.REPORT_TABLE).read()


def medallion_resumed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per table after each of three runs: initial, interrupted and restarted, and with no new data."""
    sandbox = Sandbox.create(spark, with_layers=False)
    run_pipeline = partial(
        medallion.run, sandbox.warehouse, sandbox.landing, sandbox.checkpoints
    )
    count_rows = partial(inventory.row_counts, medallion.tables(sandbox.warehouse))
    first_half_df, second_half_df = _split_lines_by_date(
        spark, data_dir, f"{MID_YEAR:%Y%m%d}"
    )

    restore_files(first_half_df, sandbox.landing)
    run_pipeline(MID_YEAR)
    counts = [count_rows()]

    # Simulate a failure in the second run after bronze and silver customers load, but before silver transactions.
    restore_files(second_half_df, sandbox.landing)
    bronze.load(
        sandbox.warehouse,
        sandbox.landing,
        sandbox.checkpoints,
        YEAR_END,
        branch_mode="overwrite",
    )
    await_termination(
        silver.start_feed(sandbox.warehouse, CUSTOMERS, sandbox.checkpoints)
    )
    run_pipeline(YEAR_END)
    counts.append(count_rows())

    run_pipeline(YEAR_END)
    counts.append(count_rows())
    return union_all(
        counts_df.select(lit(run_no).alias("run_no"), "*")
        for run_no, counts_df in enumerate(counts, 1)
    )


def medallion_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flags and segments before and after a rerun with different thresholds and the watchlist names."""
    dataset = BatchDataset(spark, data_dir)
    sandbox = Sandbox.create(spark, with_layers=False)
    time_zone = "Europe/Berlin"
    restore_files(dataset.landing_lines(), sandbox.landing)

    def run_and_count_hits(settings: Settings) -> DataFrame:
        medallion.run(
            sandbox.warehouse, sandbox.landing, sandbox.checkpoints, YEAR_END, settings
        )
        return count_rule_hits(
            *[
                gold.table(sandbox.warehouse, name).read()
                for name in (gold.FLAGS_TABLE, gold.SEGMENTS_TABLE)
            ]
        )

    before_df = materialize(run_and_count_hits(Settings(zone=time_zone)))
    segment_rules = SegmentRules(
        high_value_total=25_000, credit_risk_score=650, loyal_days=1095
    )
    watchlist_names_df = dataset.watchlist().select("listed_name")
    fraud_rules = FraudRules(
        amount_limit=5000,
        velocity_limit=20,
        usual_location="Usual_Location",
        watched_names=watchlist_names_df,
    )
    after_df = run_and_count_hits(Settings(segment_rules, fraud_rules, time_zone))
    loaded_at = (
        silver.table(sandbox.warehouse, TRANSACTIONS)
        .read()
        .select(F.max(LOCAL_LOAD_TIME))
        .scalar()
    )
    return compare_rule_hits(before_df, after_df).withColumn("loaded_at", loaded_at)


def misread_file_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows removed and added per table after reloading files with swapped columns by column name."""
    sandbox = Sandbox.create(spark, with_layers=False)
    restore_files(BatchDataset(spark, data_dir).landing_lines(), sandbox.landing)
    medallion.run(sandbox.warehouse, sandbox.landing, sandbox.checkpoints, YEAR_END)
    # Exclude the report table because its sums can differ in their last digits between runs.
    tables = [
        table
        for table in medallion.tables(sandbox.warehouse)
        if table.name != gold.REPORT_TABLE
    ]
    snapshots = run_concurrently(
        spark, *[partial(materialize, table.read()) for table in tables]
    )
    repair.repair_misread_files(
        sandbox.warehouse, sandbox.landing, sandbox.checkpoints, YEAR_END
    )
    return union_all(map(inventory.row_changes, tables, snapshots))


def continuous_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream three batches of transaction files into silver with continuous polling and one restart."""
    sandbox = Sandbox.create(spark, with_layers=False)
    batches = _split_lines_by_date(
        spark, data_dir, f"{MID_YEAR:%Y}", f"{MID_YEAR:%Y%m%d}"
    )
    for run_batches in (batches[:2], batches[2:]):
        with medallion.run_transaction_streams(
            sandbox.warehouse, sandbox.landing, sandbox.checkpoints, POLLING_INTERVAL
        ) as queries:
            for batch_df in run_batches:
                restore_files(batch_df, sandbox.landing, [TRANSACTIONS])
            process_all_available(*queries)
    return silver.table(sandbox.warehouse, TRANSACTIONS).read()


def _stream_to_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    sandbox = Sandbox.create(spark)
    restore_files(
        BatchDataset(spark, data_dir).landing_lines(), sandbox.landing, [feed]
    )
    await_termination(
        bronze.start_feed(
            sandbox.warehouse, feed, sandbox.landing, sandbox.checkpoints, YEAR_END
        )
    )
    return bronze.table(sandbox.warehouse, feed).read()


def _split_lines_by_date(
    spark: SparkSession, data_dir: str, *dates: str
) -> list[DataFrame]:
    """Split the archived lines into batches at the given dates, using each file name's delivery date prefix."""
    lines_df = BatchDataset(spark, data_dir).landing_lines()
    batch_index = sum((col("file_name") >= cutoff).cast("int") for cutoff in dates)
    return [lines_df.where(batch_index == i) for i in range(len(dates) + 1)]

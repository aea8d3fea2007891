"""Queries for the silver tables and for each cleaning step applied to raw data in isolation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ledgerlake.feeds import BRANCHES, CUSTOMERS, FEEDS, LOAD_TIME, TRANSACTIONS, Feed
from ledgerlake.jobs import bronze, inventory, silver
from ledgerlake.operators import cleaning, duplicates
from ledgerlake.operators.joins import union_all
from ledgerlake.plans.customers import normalize_addresses
from ledgerlake.plans.silver import clean_customers, clean_transactions
from ledgerlake.queries.book import MID_YEAR, YEAR_END, BatchDataset, Sandbox
from ledgerlake.session import run_concurrently
from ledgerlake.streaming.runner import append_to, await_termination


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the customer stream and write it to silver."""
    return _stream_to_silver(
        clean_customers(BatchDataset(spark, data_dir).raw_stream(CUSTOMERS)), CUSTOMERS
    )


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the transaction stream and write it to silver."""
    return _stream_to_silver(
        clean_transactions(BatchDataset(spark, data_dir).raw_stream(TRANSACTIONS)),
        TRANSACTIONS,
    )


def silver_transactions_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver transactions with nulls filled, for consumers that cannot handle nulls."""
    filled_df = clean_transactions(
        BatchDataset(spark, data_dir).raw_stream(TRANSACTIONS), fill=True
    )
    return _stream_to_silver(filled_df, TRANSACTIONS)


def silver_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean branches and write them to silver in a single batch."""
    table = silver.table(Sandbox.create(spark).warehouse, BRANCHES)
    return table.write(BatchDataset(spark, data_dir).silver(BRANCHES)).read()


def load_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze and silver row counts per feed after each of two incremental silver loads."""
    dataset = BatchDataset(spark, data_dir)
    sandbox = Sandbox.create(spark)
    sources = [bronze.table(sandbox.warehouse, feed) for feed in FEEDS]
    targets = [silver.table(sandbox.warehouse, feed) for feed in FEEDS]
    is_first_half = col(LOAD_TIME) < MID_YEAR
    counts = []
    for run_no, load_filter in enumerate((is_first_half, ~is_first_half), 1):
        append_tasks = [
            partial(table.write, dataset.raw(feed).where(load_filter), "append")
            for feed, table in zip(FEEDS, sources)
        ]
        run_concurrently(spark, *append_tasks)
        silver.load(sandbox.warehouse, sandbox.checkpoints)
        counts.append(
            inventory.row_counts(sources + targets).withColumn("run_no", lit(run_no))
        )
    return (
        union_all(counts)
        .groupBy(
            "run_no", expr("replace(table_name, 'bronze', 'silver') AS table_name")
        )
        .agg(
            expr(
                "sum(row_count) FILTER (WHERE startswith(table_name, 'bronze')) AS bronze_rows"
            ),
            expr(
                "sum(row_count) FILTER (WHERE startswith(table_name, 'silver')) AS silver_rows"
            ),
        )
        .selectExpr("*", "bronze_rows - silver_rows AS duplicates_removed")
    )


def tidy_customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each customer's addresses into street, city, state and zip code."""
    return normalize_addresses(BatchDataset(spark, data_dir).raw(CUSTOMERS))


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year-end run's load timestamp to raw transactions."""
    return cleaning.add_load_timestamp(
        BatchDataset(spark, data_dir).raw(TRANSACTIONS), YEAR_END
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw transactions."""
    return duplicates.drop_duplicate_rows(
        BatchDataset(spark, data_dir).raw_divided(TRANSACTIONS)
    )


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in raw customers with "Unknown" for strings and 0 for the credit score."""
    return cleaning.fill_nulls(BatchDataset(spark, data_dir).raw(CUSTOMERS))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event timestamp of raw transactions."""
    return cleaning.parse_time_column(
        BatchDataset(spark, data_dir).raw(TRANSACTIONS), "timestamp"
    )


def localize_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the load timestamp of raw transactions to the reporting time zone."""
    return cleaning.localize_load_time(BatchDataset(spark, data_dir).raw(TRANSACTIONS))


def lowercase_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the channel column of raw transactions."""
    return cleaning.lowercase_column(
        BatchDataset(spark, data_dir).raw(TRANSACTIONS), "channel"
    )


def split_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract city, state and zip code from raw customer addresses by position."""
    return cleaning.split_address(BatchDataset(spark, data_dir).raw(CUSTOMERS))


def type_customer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the join date and last-update timestamp of raw customers."""
    return cleaning.parse_customer_dates(BatchDataset(spark, data_dir).raw(CUSTOMERS))


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-digit characters from raw customer phone numbers."""
    return cleaning.normalize_phone(BatchDataset(spark, data_dir).raw(CUSTOMERS))


def credit_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a credit score band to raw customers."""
    return cleaning.band_credit_score(BatchDataset(spark, data_dir).raw(CUSTOMERS))


def _stream_to_silver(stream_df: DataFrame, feed: Feed) -> DataFrame:
    sandbox = Sandbox.create(stream_df.sparkSession)
    table = silver.table(sandbox.warehouse, feed)
    await_termination(append_to(table, stream_df, sandbox.checkpoints))
    return table.read()

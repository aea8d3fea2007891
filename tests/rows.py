"""Builders for small inputs. All names, contact details and amounts are made up for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.feeds import FEEDS, Feed
from ledgerlake.sources.warehouse import Table

TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    **{
        feed.folder: to_arrow_schema(feed.schema).append(
            pa.field("extract_time_utc", TIMESTAMP_TYPE)
        )
        for feed in FEEDS
    },
    "landing_lines": pa.schema(
        {
            "line_id": pa.int64(),
            "folder": pa.string(),
            "file_name": pa.string(),
            "line_text": pa.string(),
        }
    ),
    "fraud_reviews": pa.schema(
        {
            "review_id": pa.int64(),
            "transaction_id": pa.string(),
            "is_fraud": pa.bool_(),
            "reviewed_at": TIMESTAMP_TYPE,
        }
    ),
    "watchlist": pa.schema(
        {"entry_id": pa.int64(), "listed_name": pa.string(), "list_name": pa.string()}
    ),
    "fx_rates": pa.schema(
        {"currency": pa.string(), "rate_date": pa.date32(), "usd_rate": pa.float64()}
    ),
    "opening_balances": pa.schema(
        {
            "balance_id": "int64",
            "customer_id": "string",
            "currency": "string",
            "opening_balance": "double",
        }
    ),
    "contact_updates": pa.schema(
        {
            "update_id": "int64",
            "customer_id": "string",
            "email": "string",
            "phone": "string",
            "updated_at": TIMESTAMP_TYPE,
        }
    ),
}

parse_datetime = datetime.fromisoformat


def transaction(
    transaction_id: str | None = "T1",
    customer: str | None = "C1",
    branch: str | None = "B1",
    loaded: str = "2024-03-02 01:00",
    **values: object,
) -> dict:
    return {
        "transaction_id": transaction_id,
        "customer_id_trans": customer,
        "branch_id_trans": branch,
        "channel": "Web",
        "transaction_type": "payment",
        "amount": 10.0,
        "currency": "USD",
        "timestamp": "01-03-2024 12:00",
        "status": "completed",
        "extract_time_utc": parse_datetime(loaded),
        **values,
    }


def make_customer(
    customer_id: str | None = "C1", loaded: str = "2024-03-02 01:00", **values: object
) -> dict:
    return {
        "customer_id": customer_id,
        "name": "Ada Sample",
        "email": None,
        "phone": None,
        "address": None,
        "credit_score": 700,
        "join_date": "01-01-2022",
        "last_update": "01-01-2024 00:00",
        "extract_time_utc": parse_datetime(loaded),
        **values,
    }


def make_branch(
    branch_id: str | None = "B1", loaded: str = "2024-03-02 01:00", **values: object
) -> dict:
    defaults = {"name": "Central", "location": "usual_location", "timezone": "UTC"}
    return {
        "branch_id": branch_id,
        **defaults,
        "extract_time_utc": parse_datetime(loaded),
        **values,
    }


def make_bronze_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from the given rows using the feed's bronze schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[feed.folder]), feed.bronze_schema
    )


def table(spark: SparkSession, **columns: Iterable) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def write_extracts(folder: Path, **extracts: list[dict]) -> str:
    """Write one Parquet file per extract to `folder`. Omitted extracts are written as empty tables."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(extracts.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def delete_last_commit(checkpoints: str, table: Table) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoints) / table.name / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


class BronzeStreamSource:
    """A file-based streaming source that tests can append bronze rows to."""

    def __init__(self, spark: SparkSession, feed: Feed, folder: Path) -> None:
        self.spark = spark
        self.feed = feed
        self.folder = folder

    def deliver(self, *rows: dict) -> DataFrame:
        """Write the rows to a new Parquet file and return the streaming DataFrame."""
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), SCHEMAS[self.feed.folder]),
            self.folder / file_name,
        )
        return self.stream()

    def stream(self, **options: str) -> DataFrame:
        return (
            self.spark.readStream.options(**options)
            .schema(self.feed.bronze_schema)
            .parquet(str(self.folder))
        )

"""Reader for a folder of Parquet extracts, with one `<name>.parquet` file or folder per input."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.feeds import Feed
from ledgerlake.session import configure_session
from ledgerlake.sources.sizing import (
    repartition_if_oversized,
    tune_partitions_for_input,
)

LANDING_LINES_SCHEMA = (
    "line_id bigint, folder string, file_name string, line_text string"
)
FRAUD_REVIEWS_SCHEMA = (
    "review_id bigint, transaction_id string, is_fraud boolean, reviewed_at timestamp"
)
WATCHLIST_SCHEMA = "entry_id bigint, listed_name string, list_name string"
FX_RATES_SCHEMA = "currency string, rate_date date, usd_rate double"
OPENING_BALANCES_SCHEMA = (
    "balance_id bigint, customer_id string, currency string, opening_balance double"
)
CONTACT_UPDATES_SCHEMA = "update_id bigint, customer_id string, email string, phone string, updated_at timestamp"


class ExtractReader:
    """Reads extracts with explicit schemas. Timestamps stored without a time zone are read as UTC."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        path = self._path(name)
        tune_partitions_for_input(self.spark, path)
        return self.spark.read.schema(schema).parquet(path)

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed with its bronze schema: the source columns and the load timestamp."""
        return self._read(feed.folder, feed.bronze_schema)

    def raw_divided(self, feed: Feed) -> DataFrame:
        """Read a feed like `raw`, limiting rows per task for a downstream sort or hash regardless of file layout."""
        return repartition_if_oversized(self.raw(feed), self._path(feed.folder))

    def raw_stream(self, feed: Feed) -> DataFrame:
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder)
        return self.spark.readStream.schema(feed.bronze_schema).parquet(
            f"{escaped_folder}/{{{feed.folder}.parquet}}"
        )

    def landing_lines(self) -> DataFrame:
        """Read the landing zone archive, which has one row per line of each CSV file."""
        return self._read("landing_lines", LANDING_LINES_SCHEMA)

    def fraud_reviews(self) -> DataFrame:
        """Read investigators' fraud verdicts on transactions."""
        return self._read("fraud_reviews", FRAUD_REVIEWS_SCHEMA)

    def watchlist(self) -> DataFrame:
        """Read the names to screen customers against."""
        return self._read("watchlist", WATCHLIST_SCHEMA)

    def fx_rates(self) -> DataFrame:
        """Read daily exchange rates, in USD per unit of currency."""
        return self._read("fx_rates", FX_RATES_SCHEMA)

    def opening_balances(self) -> DataFrame:
        """Read customers' balances per currency before their first transaction. Higher IDs were recorded later."""
        return self._read("opening_balances", OPENING_BALANCES_SCHEMA)

    def contact_updates(self) -> DataFrame:
        """Read customers' online email and phone updates, which are not included in the customer feed."""
        return self._read("contact_updates", CONTACT_UPDATES_SCHEMA)

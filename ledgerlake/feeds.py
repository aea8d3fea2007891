"""The bank's three source feeds and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Load timestamp columns for bronze and silver, and a transaction's foreign keys to its customer and branch.
LOAD_TIME = "extract_time_utc"
LOCAL_LOAD_TIME = "extract_time_ist"
CUSTOMER_FK = "customer_id_trans"
BRANCH_FK = "branch_id_trans"


@dataclass(frozen=True)
class Feed:
    """A source feed's name and schema, with columns in file order."""

    name: str
    schema: StructType

    @property
    def folder(self) -> str:
        """Name of the feed's folder in the landing zone, and of its Parquet extract."""
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        """The business key column. Values may be duplicated or missing in the source data."""
        return self.columns[0]

    @property
    def text_schema(self) -> StructType:
        """The all-string schema of a raw CSV file, before numeric columns are cast."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def bronze_schema(self) -> StructType:
        """The source schema with the load timestamp appended."""
        return StructType(
            [*self.schema.fields, StructField(LOAD_TIME, TimestampType())]
        )


def _schema(columns: str, **numeric_types: DataType) -> StructType:
    return StructType(
        [
            StructField(name, numeric_types.get(name, StringType()))
            for name in columns.split()
        ]
    )


CUSTOMERS = Feed(
    "customers",
    _schema(
        "customer_id name email phone address credit_score join_date last_update",
        credit_score=IntegerType(),
    ),
)
TRANSACTIONS = Feed(
    "transactions",
    _schema(
        "transaction_id customer_id_trans branch_id_trans channel transaction_type amount currency timestamp status",
        amount=DoubleType(),
    ),
)
BRANCHES = Feed("branches", _schema("branch_id name location timezone"))

FEEDS = (CUSTOMERS, TRANSACTIONS, BRANCHES)
STREAMED_FEEDS = (CUSTOMERS, TRANSACTIONS)

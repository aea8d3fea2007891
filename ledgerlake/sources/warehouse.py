"""The bronze, silver and gold schemas of a Spark catalog, and their tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.session import configure_session
from ledgerlake.sources.folders import qualify_path, make_folder

LAYERS = ("bronze", "silver", "gold")
WRITE_MODES = ("append", "overwrite")


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Warehouse:
    """The three medallion layer schemas in a single catalog.

    If `location` is set, tables are external and stored at `<location>/<layer>/<table>`, so they outlive an
    in-memory catalog. A schema name `prefix` lets multiple warehouses share a catalog.
    """

    spark: SparkSession
    catalog: str = "spark_catalog"
    location: str | None = None
    prefix: str = ""
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def schema_name(self, layer: str) -> str:
        return _quote_identifier(self.catalog, self.prefix + layer)

    def layer_folder(self, layer: str) -> str:
        # Use an absolute path, because the catalog resolves relative locations against its own warehouse folder.
        return qualify_path(self.spark, f"{self.location}/{layer}")

    def create_layers(self) -> None:
        """Create any missing layer schemas."""
        for layer in LAYERS:
            location_clause = (
                f" LOCATION {_quote_literal(self.layer_folder(layer))}"
                if self.location
                else ""
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema_name(layer)}{location_clause}"
            )

    def table(self, layer: str, name: str, partition_by: str | None = None) -> Table:
        return Table(self, layer, name, partition_by)


@dataclass(frozen=True)
class Table:
    """A reference to a catalog table that may not exist yet."""

    warehouse: Warehouse
    layer: str
    name: str
    partition_by: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def identifier(self) -> str:
        return (
            f"{self.warehouse.schema_name(self.layer)}.{_quote_identifier(self.name)}"
        )

    @property
    def folder(self) -> str:
        """The table's storage location, as recorded in the catalog."""
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier}"
        ).collect()
        return next(
            row.data_type
            for row in reversed(metadata_rows)
            if row.col_name == "Location"
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def create(self, schema: StructType) -> None:
        """Create the table if it doesn't exist. Any files already at its location become part of the table."""
        if self.exists():
            return
        clauses = [
            f"({schema.toNullable().toDDL()})",
            f"USING {self.warehouse.file_format}",
        ]
        if self.partition_by:
            clauses += [
                f"PARTITIONED BY ({self.partition_by})",
                "OPTIONS (partitionOverwriteMode 'dynamic')",
            ]
        if self.warehouse.location:
            folder = f"{self.warehouse.layer_folder(self.layer)}/{self.name}"
            make_folder(self.spark, folder)
            clauses.append(f"LOCATION {_quote_literal(folder)}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} {' '.join(clauses)}"
        )
        if self.partition_by and self.warehouse.location:
            self.spark.catalog.recoverPartitions(self.identifier)

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up any rows appended by a stream since the last read."""
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.read.table(self.identifier)

    def read_stream(self, **options: str) -> DataFrame:
        return self.spark.readStream.options(**options).table(self.identifier)

    def write(self, df: DataFrame, mode: str = "overwrite") -> Table:
        """Append to or overwrite the table, creating it if needed.

        Partitioned tables use dynamic overwrite, which replaces only the partitions present in `df`. Do not use
        this on a table that is also a streaming sink: its readers see only the files in the sink's metadata log.
        """
        if mode not in WRITE_MODES:
            raise ValueError(
                f"The write mode must be one of {WRITE_MODES}, not {mode!r}"
            )
        self.create(df.schema)
        columns = self.spark.read.table(self.identifier).columns
        if set(columns) != set(df.columns):
            raise ValueError(
                f"{self.identifier} has the columns {columns}, not {df.columns}"
            )
        df.select(columns).write.insertInto(
            self.identifier, overwrite=mode == "overwrite"
        )
        return self

    def empty_partition(self, value: str | int) -> None:
        """Truncate a partition by overwriting it with an empty DataFrame."""
        empty_df = self.spark.range(0).to(self.read().drop(self.partition_by).schema)
        target = f"{self.identifier} PARTITION ({self.partition_by} = {_quote_literal(str(value))})"
        self.spark.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{nothing}}", nothing=empty_df
        )

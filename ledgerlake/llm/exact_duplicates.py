"""Exact text deduplication over a stream of Parquet files, with unbounded state.

Streaming state is stored in RocksDB and never expires. For each SHA-256 digest it holds only the id and
location of the first row seen, not the text. When a digest recurs, that row is read back from the source and
the full bytes are compared, so a hash collision cannot merge two different texts. Each row's verified
deduplication key is appended to a ledger, which is used to select the rows to keep.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    expr,
    inline,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlake.llm.runtime import (
    ScratchTables,
    configured,
    shuffle_cleanup,
    materialize_to_scratch,
    select_texts,
)
from ledgerlake.llm.words import WHITESPACE
from ledgerlake.operators.joins import lookup_join
from ledgerlake.session import configure_session
from ledgerlake.sources.folders import (
    SCRATCH_WRITE_OPTIONS,
    make_folder,
    temporary_folder,
)
from ledgerlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, await_termination

_LEDGER_SCHEMA = "file string, position long, doc_id long, characters int, digest binary, variant binary"
# Without these settings, RocksDB preallocates megabytes of disk per partition and holds it long after the last batch.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def without_whitespace(text: Column) -> Column:
    for character in reversed(WHITESPACE.decode()):
        text = replace(text, lit(character))
    return text


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Incrementally deduplicates texts from a Parquet file or an append-only Parquet directory.

    Attributes:
        spark: The Spark session.
        source: Input file or directory, with `doc_id` and `text` columns.
        folder: Directory for the checkpoint and ledger. A later run with the same directory resumes from it.
        normalise: Normalisation applied before texts are compared. Null text is passed in as an empty string.
        digest: Hash function that maps normalised bytes to a state key.
    """

    spark: SparkSession
    source: str
    folder: str
    normalise: Callable[[Column], Column] = without_whitespace
    digest: Callable[[Column], Column] = sha256

    def start(self, pace: TriggerConfig = AVAILABLE_NOW) -> StreamingQuery:
        """Start a streaming query that ingests files added since the last run."""
        configure_session(self.spark)
        make_folder(self.spark, f"{self.folder}/ledger")
        # The streaming file source treats a plain path as a directory, but a glob can also match a single file.
        source_glob = re.sub(r"(.)/*$", r"[\1]", self.source, count=1)
        stream_df = self._located(
            self.spark.readStream.schema(self._schema())
            .options(**pace.read_options)
            .parquet(source_glob)
        )
        # Each row also updates a per-file state entry, so the micro-batch can identify its input files.
        keys = array(
            struct(
                self._digest().alias("digest"),
                lit(None).cast("string").alias("new_file"),
            ),
            struct(
                lit(None).cast("binary").alias("digest"), col("file").alias("new_file")
            ),
        )
        arrival = struct(
            current_timestamp().alias("batch_time"), "doc_id", "file", "position"
        )
        state_df = (
            stream_df.select(inline(keys), arrival.alias("arrival"))
            .groupBy("digest", "new_file")
            .agg(F.min("arrival").alias("first"), count("*").alias("rows"))
        )
        writer = state_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/state"
        )
        with configured(self.spark, _STATE_STORE_CONF):
            return (
                writer.trigger(**pace.trigger)
                .foreachBatch(lambda updates_df, _: self._verify(updates_df))
                .start()
            )

    def decisions(self) -> DataFrame:
        """Return a keep-or-drop decision for every row ingested so far.

        Each duplicate group keeps the row with the most characters before normalisation, breaking ties by
        smallest id with nulls last. Among identical rows, exactly one is marked `kept`.

        Returns:
            `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, and the row's source `file` and `position`.
        """
        # Deduplicate the ledger, since a batch retried after a failure appends its rows again.
        ledger_df = (
            self.spark.read.schema(_LEDGER_SCHEMA)
            .parquet(f"{self.folder}/ledger")
            .distinct()
        )
        sort_key = "struct(-characters AS brevity, doc_id IS NULL AS nameless, doc_id, file, position)"
        groups_df = ledger_df.groupBy("digest", "variant").agg(
            expr(f"min({sort_key}) AS best"), count("*").alias("rows")
        )
        return lookup_join(
            ledger_df, groups_df, ["digest", "variant"], match_nulls=True
        ).selectExpr(
            "doc_id",
            "best.doc_id AS keep_id",
            "rows AS group_size",
            "file = best.file AND position = best.position AS kept",
            "digest",
            "file",
            "position",
        )

    def kept_rows(self) -> DataFrame:
        """Return the deduplicated source rows with all their columns."""
        source_df = self.spark.read.parquet(self.source)
        with_location_df = source_df.select(
            struct("*").alias("row"), *_row_location_columns(source_df)
        )
        return with_location_df.join(
            self.decisions().where("kept"), ["file", "position"], "left_semi"
        ).select("row.*")

    def _schema(self) -> StructType:
        return self.spark.read.parquet(self.source).select("doc_id", "text").schema

    def _located(self, df: DataFrame) -> DataFrame:
        return select_texts(df, *_row_location_columns(df))

    def _content(self) -> Column:
        return self.normalise(col("text")).cast("binary")

    def _digest(self) -> Column:
        return self.digest(self._content())

    def _rows_of(self, files_df: DataFrame) -> DataFrame:
        """Read rows from the listed source files without scanning any others."""
        paths = [path for (path,) in files_df.distinct().collect()]
        return self._located(self.spark.read.parquet(self.source)).where(
            col("file").isin(paths)
        )

    def _verify(self, updates_df: DataFrame) -> None:
        """Verify digest matches against each digest's first row, then append all batch rows to the ledger."""
        with ScratchTables() as scratch:
            updates_df = scratch.store(updates_df, self.spark)
            hits_df = updates_df.where("digest IS NOT NULL AND rows > 1").select(
                "digest", "first.file", "first.position"
            )
            originals_df = self._rows_of(hits_df.select("file")).join(
                hits_df, ["file", "position"]
            )
            originals_df = scratch.store(
                originals_df.select("digest", self._content().alias("original"))
            )

            batch_df = self._rows_of(
                updates_df.where("digest IS NULL").select("new_file")
            )
            batch_df = batch_df.withColumns(
                {"characters": length("text"), "content": self._content()}
            ).drop("text")
            batch_df = lookup_join(
                batch_df.withColumn("digest", self.digest(col("content"))),
                originals_df,
                ["digest"],
                "left",
            )
            # On a hash collision, distinguish the row by its full normalised content.
            batch_df = batch_df.withColumn(
                "variant", expr("CASE WHEN content != original THEN content END")
            )
            with shuffle_cleanup(self.spark):
                batch_df.drop("content", "original").write.parquet(
                    f"{self.folder}/ledger", mode="append"
                )


def _row_location_columns(df: DataFrame) -> tuple[Column, Column]:
    metadata = df.metadataColumn("_metadata")
    return metadata["file_path"].alias("file"), metadata["row_index"].alias("position")


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Stream a Parquet table once and return its `StreamingDeduplicator.decisions`."""
    with temporary_folder(spark) as folder:
        deduplicator = StreamingDeduplicator(spark, source, folder)
        await_termination(deduplicator.start())
        return materialize_to_scratch(deduplicator.decisions())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame, keeping the rows selected by `StreamingDeduplicator.decisions`."""
    with temporary_folder(docs.sparkSession) as folder:
        docs.write.options(**SCRATCH_WRITE_OPTIONS).parquet(f"{folder}/source")
        deduplicator = StreamingDeduplicator(
            docs.sparkSession, f"{folder}/source", folder
        )
        await_termination(deduplicator.start())
        return materialize_to_scratch(deduplicator.kept_rows())

"""The landing zone: one folder of CSV files per feed.

Parsing is permissive. The first non-blank line is treated as the header and dropped regardless of its content.
Fields are mapped by position. Missing, empty and malformed fields become null, and extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    from_csv,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.streaming import DataStreamReader

from ledgerlake.feeds import FEEDS, Feed
from ledgerlake.functions.text import is_blank
from ledgerlake.functions.values import safe_cast
from ledgerlake.operators.joins import lookup_join
from ledgerlake.session import run_concurrently
from ledgerlake.sources.folders import make_folder

FILE_KEY = ["folder", "file_name"]
LINES_PER_CHUNK = 1_000_000

_FILE_PATH_EXPR = "_metadata.file_path AS file"


def read_feed(
    spark: SparkSession,
    landing: str,
    feed: Feed,
    reordered_files: DataFrame | None = None,
) -> DataFrame:
    """Read all of a feed's files as a batch, mapping fields by name for any listed in `reordered_files`."""
    if reordered_files is None:
        return parse_records(
            _filter_data_lines(_read_text(spark.read, landing, feed)), feed
        )
    return _parse_by_position_and_name(
        _read_text(spark.read, landing, feed), feed, reordered_files
    ).select("correct.*")


def stream_feed(
    spark: SparkSession,
    landing: str,
    feed: Feed,
    archive: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream a feed's files as they arrive, optionally moving processed files to `archive` to speed up listing."""
    if archive:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive}
    # The default maxFileAge skips files a week older than the newest one, which could drop late-arriving files.
    return parse_records(
        _filter_data_lines(
            _read_text(
                spark.readStream.options(maxFileAge="36500d", **options), landing, feed
            )
        ),
        feed,
    )


def fields(feed: Feed) -> Column:
    """Parse `line_text` into a struct of string fields named after the feed's columns."""
    return from_csv("line_text", feed.text_schema.simpleString())


def parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse data lines into the feed's columns, casting numeric fields to their declared types."""
    parsed_df = lines.select(inline(array(fields(feed))))
    return parsed_df.select(
        *[
            safe_cast(field.name, field.dataType).alias(field.name)
            for field in feed.schema
        ]
    )


def parse_header_names(header_col: str) -> Column:
    return expr(f"transform(split({header_col}, ','), name -> lower(trim(name)))")


def find_reordered_files(spark: SparkSession, landing: str, feed: Feed) -> DataFrame:
    """Return each `file` whose header has the expected columns in a different order, with their `positions`."""
    header_names = parse_header_names("line_text")
    expected_names = lit(feed.columns)
    first_splits_df = _read_text(spark.read, landing, feed).where(
        "_metadata.file_block_start = 0"
    )
    return (
        _mark_header_lines(first_splits_df, _FILE_PATH_EXPR)
        .where(
            col("is_header")
            & (header_names != expected_names)
            & (sort_array(header_names) == sort_array(expected_names))
        )
        .select(
            "file",
            transform(
                expected_names, lambda name: array_position(header_names, name) - 1
            ).alias("positions"),
        )
    )


def read_by_position_and_name(
    spark: SparkSession, landing: str, feed: Feed, reordered_files: DataFrame
) -> DataFrame:
    """Read only `reordered_files`, parsing each data line both by position (`misread`) and by name (`correct`)."""
    paths = [path for (path,) in reordered_files.select("file").collect()]
    return _parse_by_position_and_name(
        _read_text(spark.read, landing, feed).where(
            col("_metadata.file_path").isin(paths)
        ),
        feed,
        reordered_files,
    )


def _parse_by_position_and_name(
    text_df: DataFrame, feed: Feed, reordered_files: DataFrame
) -> DataFrame:
    def build_record(values: Sequence[Column | str]) -> Column:
        return struct(
            *[
                safe_cast(value, field.dataType).alias(field.name)
                for value, field in zip(values, feed.schema)
            ]
        )

    lines = lookup_join(
        _filter_data_lines(text_df, _FILE_PATH_EXPR), reordered_files, ["file"], "left"
    )
    positions = [
        coalesce(col("positions")[index], lit(index))
        for index in range(len(feed.columns))
    ]
    return lines.select("positions", inline(array(fields(feed)))).select(
        build_record(feed.columns).alias("misread"),
        build_record([array(*feed.columns)[position] for position in positions]).alias(
            "correct"
        ),
    )


def _read_text(
    reader: DataFrameReader | DataStreamReader, landing: str, feed: Feed
) -> DataFrame:
    """Read lines as plain text, because the CSV reader would also skip lines that contain only tabs."""
    return reader.text(f"{landing}/{feed.folder}", recursiveFileLookup=True)


def _filter_data_lines(text_df: DataFrame, *extra_exprs: str) -> DataFrame:
    return _mark_header_lines(text_df, *extra_exprs).where("NOT is_header")


def _mark_header_lines(text_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Drop blank lines and add an `is_header` column.

    A file's first line can only be identified by row order within a task, which no SQL function can access
    without a shuffle. Large files are still read in multiple splits, and only the first split has a header.
    """

    def mark_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_hash = np.zeros(1, np.int64)
        for batch in batches:
            path_hashes = np.append(previous_hash, batch["beginning_of"].to_numpy())
            previous_hash = path_hashes[-1:]
            is_header = (path_hashes[1:] != path_hashes[:-1]) & (path_hashes[1:] != 0)
            yield batch.drop_columns("beginning_of").append_column(
                "is_header", pa.array(is_header)
            )

    first_split_hash_expr = "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), 0) AS beginning_of"
    lines = text_df.selectExpr(
        "value AS line_text", *extra_exprs, first_split_hash_expr
    ).where(~is_blank("line_text"))
    return lines.mapInArrow(
        mark_headers, lines.drop("beginning_of").schema.add("is_header", "boolean")
    )


def create_landing_zone(spark: SparkSession, landing: str) -> None:
    for feed in FEEDS:
        make_folder(spark, f"{landing}/{feed.folder}")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return `header_id`, `header_text` and `line_count` (including the header) per file, ignoring blank lines."""
    return (
        lines.where(~is_blank("line_text"))
        .groupBy(FILE_KEY)
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line_text", "line_id").alias("header_text"),
            count("*").alias("line_count"),
        )
    )


def restore_files(
    lines: DataFrame,
    landing: str,
    feeds: Sequence[Feed] = FEEDS,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Restore archived lines as CSV files in a landing zone, keeping any existing files.

    Large files are hash-partitioned into chunks of about `lines_per_piece` lines so that no task has to write
    a whole file. Each chunk starts with the header, and together the chunks contain the same rows as the original.
    """
    restore = partial(_restore_feed, lines, landing, lines_per_piece)
    run_concurrently(lines.sparkSession, *[partial(restore, feed) for feed in feeds])


def _restore_feed(
    lines: DataFrame, landing: str, lines_per_piece: int, feed: Feed
) -> None:
    feed_lines = lines.where(col("folder") == feed.folder)
    file_headers = extract_file_headers(feed_lines).withColumn(
        "pieces", ceil(col("line_count") / lines_per_piece)
    )
    chunked_lines = lookup_join(feed_lines, file_headers, FILE_KEY, "left").selectExpr(
        "file_name",
        "IF(line_id > header_id, pmod(xxhash64(line_id), pieces), 0) AS piece",
        "line_id",
        "line_text",
    )
    added_headers = file_headers.where("pieces > 1").selectExpr(
        "file_name",
        "explode(sequence(1, pieces - 1)) AS piece",
        "header_id AS line_id",
        "header_text AS line_text",
    )
    (
        chunked_lines.unionByName(added_headers)
        .select(
            concat_ws("-", "file_name", "piece").alias("file"), "line_id", "line_text"
        )
        .repartition("file")
        .sortWithinPartitions("file", "line_id")
        .drop("line_id")
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(f"{landing}/{feed.folder}")
    )

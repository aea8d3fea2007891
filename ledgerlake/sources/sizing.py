"""Partition batch work by input size, so that more data produces more tasks instead of larger ones."""

from __future__ import annotations

import math
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ledgerlake.session import (
    apply_conf_defaults,
    get_shuffle_partitions_key,
    shuffle_partitions,
)
from ledgerlake.sources.folders import bytes_in, materialize

# Rows take about 15x their Parquet size in a sort or hash table, and joins and cubes multiply the row count.
INPUT_BYTES_PER_PARTITION = 4 << 20

# This many transactions take about 400 MB in a hash table.
MOST_ROWS_PER_TASK = 1_500_000

# Spark estimates a 4 MB open cost per file, so a 16 MB partition holds at most this many files, however small.
MAX_FILES_PER_TASK = 4

# Applied to keys that are not already set on the session.
LARGE_INPUT_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "48m",
    # Intermediate files skip dictionary encoding; Zstandard's fastest level compresses the repeated values instead.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# These defaults also act as upper bounds, since a task sorts or hashes all of its input rows.
TASK_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)

# Inputs are opened from multiple threads, and a smaller input must not lower the partition count set by a larger one.
_resize_lock = threading.Lock()


def tune_partitions_for_input(spark: SparkSession, path: str) -> None:
    """Increase the session's partition count to suit the size of a file or folder. No-op for small inputs.

    Adaptive execution coalesces partitions that turn out small. Existing stateful streams keep their partition
    count. If coalescing is disabled, new streams start with the increased count.
    """
    num_partitions = math.ceil(bytes_in(spark, path) / INPUT_BYTES_PER_PARTITION)
    if num_partitions > spark.sparkContext.defaultParallelism:
        apply_conf_defaults(spark, LARGE_INPUT_DEFAULTS)
        for key in TASK_SIZE_CONF_KEYS:
            spark.conf.set(
                key,
                min(
                    spark.conf.get(key), LARGE_INPUT_DEFAULTS[key], key=_parse_byte_size
                ),
            )
    with _resize_lock:
        if num_partitions > shuffle_partitions(spark):
            spark.conf.set(get_shuffle_partitions_key(spark), num_partitions)


def repartition_if_oversized(scan_df: DataFrame, path: str) -> DataFrame:
    """Repartition a plain scan of the Parquet data at `path` if any partition has too many rows.

    Spark sorts or hashes all of a task's rows for map-side reduction before a shuffle, and no split size can
    divide a row group, so the rows are rewritten to small scratch files. A shuffle would not help: above 200
    partitions, the shuffle writer also buffers a task's rows.
    """
    if bytes_in(scan_df.sparkSession, path) <= _parse_byte_size(
        LARGE_INPUT_DEFAULTS["spark.sql.files.maxPartitionBytes"]
    ):
        return scan_df
    # Counting reads only the Parquet footers, not the column data.
    partition_counts = (
        scan_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_partition_rows, total_rows = partition_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    if not total_rows or max_partition_rows <= MOST_ROWS_PER_TASK:
        return scan_df
    return materialize(
        scan_df, maxRecordsPerFile=MOST_ROWS_PER_TASK // MAX_FILES_PER_TASK
    )


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as "4096", "64k" or "128MB" to bytes."""
    normalized = size.strip().lower().removesuffix("b")
    return int(normalized.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(normalized[-1]) + 1)

"""Spark session settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Applied only to keys that are not already set on the session.
DEFAULT_CONF = {
    # Deduplication keeps state for every row, so the state must be stored on disk instead of the heap.
    # Changelog checkpointing stays off: each scheduled run would replay it and reinsert all earlier keys.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Split skewed join partitions even if this adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most aggregations here have nearly as many keys as rows, so the small first-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Allow one sketch per branch and month. Above the default of 128, a task falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # JVM case mappings are sufficient, and loading ICU's tables stalls each new executor for seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Applied only to sessions started by this package.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share generated code across the micro-batches of all streams instead of compiling it per stream.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def start_session(
    app_name: str = "ledgerlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. The master and resources come from `settings` or spark-submit."""
    return configure_session(
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONF, **(settings or {})})
        .getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which all source timestamps use, and apply any missing defaults."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(DEFAULT_CONF)
    if is_local_mode(spark):
        # A stateful stream opens one state store per shuffle partition and never coalesces them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # A 1 MB shuffle partition takes about a second to process, which would leave the other cores idle.
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "64k"
    apply_conf_defaults(spark, defaults)
    return spark


def apply_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions_key(spark: SparkSession) -> str:
    """Return the config key for batch shuffle partitions. `initialPartitionNum` only applies with AQE coalescing."""
    aqe_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    coalescing_enabled = all(
        spark.conf.get(key).strip().lower() == "true" for key in aqe_keys
    )
    return (
        INITIAL_PARTITIONS_KEY if coalescing_enabled else "spark.sql.shuffle.partitions"
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of partitions for a batch shuffle."""
    return int(
        spark.conf.get(get_shuffle_partitions_key(spark), None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Utilities for Hadoop-compatible file systems, and scratch space that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import is_local_mode

# Scratch files are only read once or twice, and dictionary encoding dominates the cost of writing Parquet.
SCRATCH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

# Maps each DataFrame returned by `materialize` to its scratch folder.
_folders_by_df: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects, which have no public PySpark wrapper."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified path, including the file system scheme."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.makeQualified(path).toString()


def list_folder(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a folder's entries, or an empty set if it doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return (
        {entry.getPath().getName() for entry in fs.listStatus(path)}
        if fs.exists(path)
        else set()
    )


def bytes_in(spark: SparkSession, path_pattern: str) -> int:
    """Return the total size in bytes of a file, folder or glob, or 0 if nothing matches."""
    fs, path = _resolve_hadoop_path(spark, path_pattern)
    return sum(
        fs.getContentSummary(match.getPath()).getLength()
        for match in fs.globStatus(path) or []
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def write_file(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _resolve_hadoop_path(spark, source)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def appearing_whole(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder and rename it to `folder` if the `with` block succeeds."""
    staging_folder = f"{folder.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    make_folder(spark, staging_folder)
    yield staging_folder
    move_folder(spark, staging_folder, folder)


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new, empty folder under `spark.checkpoint.dir`, which is removed when the application ends.

    Only a session on one machine may leave the setting out; it then gets a local temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = f"file://{tempfile.gettempdir()}"
    folder = f"{root.rstrip('/')}/ledgerlake-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a folder from `create_scratch_folder` and delete it when the `with` block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        _remove_scratch(spark, folder)


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def materialize(rows: DataFrame, **options: str | int) -> DataFrame:
    """Write a DataFrame to scratch space once and read it back. `options` are passed to the Parquet writer.

    This truncates the lineage like `checkpoint()`, but allows column pruning and gives the optimizer
    accurate size statistics for broadcast decisions.
    """
    folder = create_scratch_folder(rows.sparkSession)
    materialized_df = _materialize_to_parquet(rows, folder, **options)
    _folders_by_df[materialized_df] = folder
    return materialized_df


def release(*copies: DataFrame) -> None:
    """Delete the scratch folders of DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in copies:
        _remove_scratch(df.sparkSession, _folders_by_df.pop(df))


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block, so long-running streams don't leak scratch files.

    The result is read through `spark`, if given, because a stream's own session has adaptive execution disabled.
    """
    with temporary_folder(rows.sparkSession) as folder:
        yield _materialize_to_parquet(rows, folder, spark)


def _materialize_to_parquet(
    rows: DataFrame,
    folder: str,
    spark: SparkSession | None = None,
    **options: str | int,
) -> DataFrame:
    rows.write.options(**SCRATCH_WRITE_OPTIONS, **options).parquet(
        folder, mode="append"
    )
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(folder)

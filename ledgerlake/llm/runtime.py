"""Session utilities for the corpus operators: shipping code to executors and managing scratch tables."""

from __future__ import annotations

import io
import json
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, from_json, lit

from ledgerlake.session import configure_session
from ledgerlake.sources.folders import (
    materialize,
    materialized,
    release,
    create_scratch_folder,
    write_file,
)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Prepare a session for Python tasks: limit the Arrow batch size and ship this package to the executors once."""
    configure_session(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    if spark.sparkContext not in _prepared_contexts:
        archive_path = f"{create_scratch_folder(spark)}/ledgerlake-tasks.zip"
        write_file(spark, archive_path, _zip_package())
        spark.sparkContext.addPyFile(archive_path)
        _prepared_contexts.add(spark.sparkContext)
    return spark


def _zip_package() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` with nulls replaced by empty strings, and any `extra_columns`."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to batches of the `text` column as an Arrow UDF."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return func(texts)

    # If the UDF were deterministic, the optimiser would inline it into each filter on its result and run it twice.
    return arrow_udf(map_batch, return_type).asNondeterministic()(text_or_empty())


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its number of elements."""
    return from_json(lit(json.dumps(value)), data_type)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` for the duration of a `with` block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable cleanup of shuffle files once their result is stored, instead of waiting for garbage collection."""
    return configured(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared scratch folder, where it remains until the application ends."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


class ScratchTables(ExitStack):
    """Tables in the shared scratch folder that are released at the end of a `with` block."""

    def store(self, df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
        """Materialise `df` and read it back through `spark`, which defaults to the DataFrame's own session."""
        with shuffle_cleanup(df.sparkSession):
            return self.enter_context(materialized(df, spark))

    def adopt(self, table: DataFrame) -> DataFrame:
        """Take ownership of a table materialised by another operator so that it is also released on exit."""
        self.callback(release, table)
        return table

"""Deduplication for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

# Lossless string casts by data type. Adding 0 normalizes -0.0 to 0.0 so that the two compare equal.
_STRING_CAST_TEMPLATES = {
    "timestamp": "string(unix_micros({}))",
    "double": "string({} + 0D)",
    "float": "string({} + 0D)",
}


def drop_duplicate_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate rows on `columns` (all columns by default), treating nulls as equal.

    Streams keep every row's digest in checkpointed state, so duplicates are detected however late they
    arrive, even after a restart, and no row is dropped as late data.
    """
    if df.isStreaming:
        return (
            _digest_and_deduplicate_batches(df, columns)
            .dropDuplicates(["_digest"])
            .drop("_digest")
        )
    return df.dropDuplicates(list(columns or df.columns))


def drop_duplicates_within_watermark(
    stream: DataFrame, columns: Sequence[str], event_time: str, watermark_delay: str
) -> DataFrame:
    """Like `drop_duplicate_rows`, but evict a row's state once it is `watermark_delay` behind the latest event time.

    `event_time` must be one of `columns`. Rows that arrive behind the watermark are dropped.
    """
    watermarked = _digest_and_deduplicate_batches(stream, columns).withWatermark(
        event_time, watermark_delay
    )
    return watermarked.dropDuplicates(["_digest", event_time]).drop("_digest")


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return the SHA-256 of non-nested columns. Values are length-prefixed, and nulls differ from empty strings."""
    dtypes = df.select(*columns).dtypes if columns else df.dtypes
    if nested_columns := [name for name, dtype in dtypes if "<" in dtype]:
        raise ValueError(
            f"The nested columns {nested_columns} have no unambiguous text"
        )
    string_exprs = [
        _STRING_CAST_TEMPLATES.get(dtype, "string({})").format(f"`{name}`")
        for name, dtype in dtypes
    ]
    fields = ", ".join(
        f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
        for expr in string_exprs
    )
    return F.expr(f"unhex(sha2(concat({fields}), 256))")


def _digest_and_deduplicate_batches(
    stream: DataFrame, columns: Sequence[str] | None
) -> DataFrame:
    """Add a `_digest` of the columns and deduplicate within each Arrow batch, before the shuffle.

    Spark does no map-side deduplication on streams, so if a faulty producer repeated a record a billion
    times, every duplicate would otherwise be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Dictionary indices are assigned in order of first occurrence.
            indices = batch["_digest"].dictionary_encode().indices.to_numpy()
            yield batch.filter(np.diff(np.maximum.accumulate(indices), prepend=-1) > 0)

    hashed = stream.withColumn("_digest", row_digest(stream, columns))
    return hashed.mapInArrow(deduplicate_batches, hashed.schema)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each map task emits at
    most one row per key. The output is partitioned and sorted by the raw keys, so it compresses well and
    a join on those keys needs no further shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        df.withColumn("_place", row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )

"""Size-limited samples of labelled texts for training the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from ledgerlake.llm.runtime import nested_literal, text_or_empty

MAX_LABELS = 1000
_HASH_RANGE = 1 << 48


def sample_per_label(df: DataFrame, label: Column, bytes_per_label: int) -> DataFrame:
    """Sample distinct `(text, label)` rows with an expected text size of at most `bytes_per_label` per label.

    Whole texts are sampled by hash, so the result is deterministic, and every label gets at least one text.
    Labels are cast to strings and null labels are dropped. Raises `ValueError` for more than `MAX_LABELS` labels.
    """
    labelled = df.select(
        text_or_empty().alias("text"), label.cast("string").alias("label")
    )
    labelled = labelled.where("label IS NOT NULL")
    text_hash = pmod(xxhash64("text"), lit(_HASH_RANGE))
    fraction = least(lit(1.0), bytes_per_label / F.sum(octet_length("text") + 1))
    thresholds = labelled.groupBy("label").agg(
        greatest((fraction * _HASH_RANGE).cast("long"), F.min(text_hash))
    )
    thresholds = dict(thresholds.take(MAX_LABELS + 1))
    if len(thresholds) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")
    return labelled.where(
        text_hash <= nested_literal(thresholds, "map<string, long>")[col("label")]
    ).distinct()

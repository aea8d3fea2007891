"""Text normalization and label concatenation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)


def digits_only(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only spaces."""
    return isnull(trim_to_null(text))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparison, returning null if it is blank."""
    return lower(trim_to_null(text))


def normalize_and_collapse_spaces(text: Column | str) -> Column:
    """Apply `normalize_text` and collapse consecutive spaces into one."""
    return regexp_replace(normalize_text(text), " +", " ")


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true as a comma-separated string, in the given order."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )


def concat_distinct_labels(column: str, labels: Iterable[str]) -> Column:
    """Aggregate the `labels` that occur in the group into a sorted, comma-separated string."""
    value = col(column)
    return concat_matching_labels(
        {label: bool_or(value == label) for label in sorted(labels)}
    )

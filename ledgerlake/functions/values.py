"""Helpers for nulls, numeric values and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, trim, upper, when, xxhash64
from pyspark.sql.types import DataType, DoubleType, IntegerType

# A plain cast is too permissive: it would parse "100.00D", a debit in some ledgers, as 100.
_NUMBER_PATTERNS = {
    IntegerType(): r"\A[+-]?\d++\z",
    DoubleType(): r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z",
}


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prepend a hash to the grouping keys, since hashes are much cheaper to sort than IDs with a common prefix."""
    return [xxhash64(*keys), *keys]


def safe_cast(text: Column | str, data_type: DataType) -> Column:
    """Cast a raw field to integer or double, returning null if it is invalid. Other types pass through."""
    column = col(text) if isinstance(text, str) else text
    if data_type not in _NUMBER_PATTERNS:
        return column
    return when(column.rlike(_NUMBER_PATTERNS[data_type]), column.try_cast(data_type))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), col(column))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def to_cents(amount: Column | str) -> Column:
    """Round to two decimals so that floating-point summation order cannot push a total across a threshold."""
    return F.round(amount, 2)


def normalize_currency_code(column: str) -> Column:
    return upper(trim(column))

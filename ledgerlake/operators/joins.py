"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlake.functions.values import all_not_null


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join facts to a dimension on shared key columns, keeping the join eligible for AQE skew handling.

    Spark broadcasts the dimension if its runtime size allows. Otherwise adaptive query execution (AQE) splits
    skewed fact partitions, but only if each side of the join has its own shuffle. A dimension that was just
    aggregated by the join keys would reuse that partitioning and leave a hot key in a single task. Null-safe
    equality prevents this because it requires a different partitioning from the raw keys.

    `how` is "inner", "left", "left_semi" or "left_anti". Null keys match only if `match_nulls` is set.
    """
    if not match_nulls:
        dimension = dimension.where(all_not_null(*join_keys))
        if how in ("inner", "left_semi"):
            facts = facts.where(all_not_null(*join_keys))
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return facts.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)

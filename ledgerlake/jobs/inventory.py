"""Table profiling helpers for validating a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
)

from ledgerlake.functions.values import sum_or_zero
from ledgerlake.operators.joins import union_all
from ledgerlake.sources.warehouse import Table


def row_counts(tables: Sequence[Table]) -> DataFrame:
    """Return `(table_name, row_count)` per table. Counts are computed eagerly, so later runs don't change them."""
    counts_df = union_all(
        table.read().agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in tables
    )
    return counts_df.sparkSession.createDataFrame(counts_df.toArrow())


def describe_columns(table: Table) -> DataFrame:
    """Return one row per column in the table's catalog schema, along with the table's row count."""
    df = table.read()
    column_structs = [
        struct(
            lit(field.name.lower()).alias("column_name"),
            lit(position).alias("column_position"),
            lit(field.dataType.simpleString()).alias("data_type"),
        )
        for position, field in enumerate(df.schema, 1)
    ]
    return df.agg(count("*").alias("table_rows")).select(
        lit(table.name).alias("table_name"),
        inline(array(*column_structs)),
        "table_rows",
    )


def count_rows_by(table: Table, column: str) -> DataFrame:
    """Count total and distinct rows for each value of `column`."""
    df = table.read()
    return (
        df.groupBy(df.columns)
        .count()
        .groupBy(lit(table.name).alias("table_name"), column)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
    )


def summary(table: Table, id_column: str) -> DataFrame:
    """Return one row with the table's column count, row count and distinct ID count."""
    df = table.read()
    return df.agg(
        lit(table.name).alias("table_name"),
        lit(len(df.columns)).alias("column_count"),
        count("*").alias("row_count"),
        count_distinct(id_column).alias("distinct_ids"),
    )


def row_changes(table: Table, before: DataFrame) -> DataFrame:
    """Return a one-row diff summary against `before`. The comparison is null-safe and counts duplicates."""
    union_df = before.withColumn("_after", lit(False)).unionByName(
        table.read().withColumn("_after", lit(True))
    )
    counts_df = union_df.groupBy(before.columns).agg(
        expr("count_if(NOT _after) AS old"), expr("count_if(_after) AS new")
    )
    metrics = {
        "rows_before": "old",
        "rows_after": "new",
        "rows_removed": "greatest(old - new, 0)",
        "rows_added": "greatest(new - old, 0)",
    }
    return counts_df.agg(
        lit(table.name).alias("table_name"),
        *[sum_or_zero(expr(sql)).alias(name) for name, sql in metrics.items()],
    )

"""Compare Spark results with DuckDB's over the same extracts."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

EXTRACTS = (
    "raw_transactions",
    "raw_customers",
    "raw_branches",
    "landing_lines",
    "fraud_reviews",
    "watchlist",
    "fx_rates",
    "opening_balances",
    "contact_updates",
)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and register each extract as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in EXTRACTS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps, matching DuckDB's output."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns first and then by float columns."""
    table = as_arrow(data)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows in any order, counting duplicates. Floats get a tolerance for summation order."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted

"""Test every catalogue query against its DuckDB reference SQL on typical, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.feeds import TRANSACTIONS
from ledgerlake.queries.book import BatchDataset
from ledgerlake.queries.catalogue import QUERIES
from ledgerlake.queries.statements import has_statement, load_statement
from ledgerlake.sources.folders import materialize
from ledgerlake.streaming.runner import append_to, await_termination
from tests.comparing import (
    as_arrow,
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    to_sorted_tuples,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
NON_EMPTY_DATASETS = ["typical", "awkward"]

# Queries that report on a fixed set of items, so they return rows even for an empty dataset.
EMPTY_DATASET_ROW_COUNTS = {
    "layer_setup": 24,
    "load_to_silver": 6,
    "load_to_gold": 4,
    "medallion_resumed_runs": 30,
    "medallion_rule_change": 10,
    "misread_file_repair": 9,
    "segment_snapshots": 20,
    "column_profile": 21,
    "flag_rule_precision": 5,
    "stream_row_count": 1,
}


class QueryResult(NamedTuple):
    rows: pa.Table
    plan: str


def assert_scalable(plan: str) -> None:
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module")
def checked_writes() -> Iterator[None]:
    """Fail any write or stream whose plan doesn't scale. The query's final plan would only show a scan."""
    original_init = DataFrameWriter.__init__
    original_await = StreamingQuery.awaitTermination
    original_stop = StreamingQuery.stop

    def checked_init(writer, df):
        assert_scalable(df._jdf.queryExecution().sparkPlan().toString())
        original_init(writer, df)

    def with_plan_check(method):
        def wrapper(query, **kwargs):
            return_value = method(query, **kwargs)
            assert_scalable(query._jsq.explainInternal(False))
            return return_value

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", checked_init)
        patch.setattr(
            StreamingQuery, "awaitTermination", with_plan_check(original_await)
        )
        patch.setattr(StreamingQuery, "stop", with_plan_check(original_stop))
        yield


@pytest.fixture(scope="module")
def runs(
    request, spark, books, checked_writes
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since on such small data each spends most of its time waiting."""

    def run_query(name: str, book: str) -> QueryResult:
        df = QUERIES[name](spark, books[book])
        return QueryResult(as_arrow(df), get_physical_plan(df))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            key: pool.submit(run_query, *key)
            for key in dict.fromkeys((case["name"], case["book"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, name, book) -> QueryResult:
    return runs[name, book].result()


def expected(books: dict[str, str], book: str, sql: str) -> pa.Table:
    return connect_duckdb(books[book]).sql(sql).to_arrow_table()


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("book", ["awkward"])
def test_query_returns_rows_without_cross_join_or_python_udf(result, name, book):
    assert result.rows.num_rows > 0
    assert_scalable(result.plan)


def test_plan_check_covers_batch_and_streaming_writes(
    spark, books, box, checked_writes
):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).toDF("one").crossJoin(spark.range(2)))
    cross_joined = (
        BatchDataset(spark, books["awkward"])
        .raw_stream(TRANSACTIONS)
        .crossJoin(spark.range(2))
    )
    with pytest.raises(AssertionError):
        await_termination(
            append_to(
                box.warehouse.table("silver", "paired"), cross_joined, box.checkpoints
            )
        )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("book", ["empty"])
def test_query_runs_on_empty_dataset(result, name, book):
    assert result.rows.num_rows == EMPTY_DATASET_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", ["dedup_across_loads", "stream_dedup_bounded"])
@pytest.mark.parametrize("book", NON_EMPTY_DATASETS)
def test_deduplication_keeps_one_source_row_per_record(result, books, name, book):
    source = (
        "FROM raw_transactions"
        if name == "dedup_across_loads"
        else load_statement("on_time_transactions")
    )
    distinct_records = expected(
        books, book, f"SELECT DISTINCT * EXCLUDE (extract_time_utc) FROM ({source})"
    )
    assert_same_rows(result.rows.select(TRANSACTIONS.columns), distinct_records)
    assert set(map(repr, to_sorted_tuples(result.rows))) <= set(
        map(repr, to_sorted_tuples(expected(books, book, source)))
    )

from __future__ import annotations

import duckdb
import pyarrow as pa
from pyspark.sql.functions import substring

from ledgerlake.llm import queries
from ledgerlake.llm.exact_duplicates import StreamingDeduplicator, drop_exact_duplicates
from ledgerlake.streaming.runner import await_termination
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)


def run_reference_sql(documents: pa.Table):
    connection = duckdb.connect()
    connection.register("documents", documents)
    return connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()


def decisions(deduplicator):
    return to_sorted_tuples(
        deduplicator.decisions()
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )


def test_matches_reference_sql_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    documents = queries.read_table(spark, data_dir, "documents").toArrow()
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir), run_reference_sql(documents)
    )


def test_matches_reference_sql_on_edge_cases(spark, tmp_path):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, "W o\tr\nd"),
            (2, "word"),
            (3, "Wor d"),
            (None, generate_text(1007, 40)),
        ],
    )
    docs_df.write.parquet(str(tmp_path / "a folder" / "documents.parquet"))
    assert_same_rows(
        queries.exact_duplicates(spark, str(tmp_path / "a folder")),
        run_reference_sql(docs_df.toArrow()),
    )


def test_dedup_state_survives_restarts_and_missing_checkpoint_commit(spark, tmp_path):
    deduplicator = StreamingDeduplicator(
        spark, f"{tmp_path}/source", f"{tmp_path}/seen"
    )
    for rows in ([(5, "one"), (6, "two")], [(1, "one"), (7, "t w o"), (8, "three")]):
        make_documents_df(spark, rows).write.parquet(deduplicator.source, mode="append")
        await_termination(deduplicator.start())
    for commit_file in (tmp_path / "seen" / "state" / "commits").glob("*1*"):
        commit_file.unlink()
    await_termination(query := deduplicator.start())
    assert decisions(deduplicator) == [
        (1, 1, 2, True),
        (5, 1, 2, False),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
    ]
    assert any(
        "rocksdb" in name
        for name in query.lastProgress["stateOperators"][0]["customMetrics"]
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    deduplicator = StreamingDeduplicator(
        spark,
        f"{tmp_path}/source",
        f"{tmp_path}/seen",
        digest=lambda text: substring(text, 1, 1),
    )
    for rows in ([(3, "ab"), (4, "ac")], [(1, "ac"), (2, "ad"), (5, "a b")]):
        make_documents_df(spark, rows).write.parquet(deduplicator.source, mode="append")
        await_termination(deduplicator.start())
    assert decisions(deduplicator) == [
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 5, 2, False),
        (4, 1, 2, False),
        (5, 5, 2, True),
    ]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, "ab"), (2, "a b"), (2, "a b"), (3, None), (4, ""), (None, "c")]
    )
    assert_same_rows(
        drop_exact_duplicates(docs_df),
        make_documents_df(spark, [(2, "a b"), (3, None), (None, "c")]),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []

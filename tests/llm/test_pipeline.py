from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, raise_error

import corpus_pipeline
from ledgerlake.llm.runtime import materialize_to_scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_documents_df,
    generate_text,
)


def write_tables(spark, data_dir, document_rows, benchmark_rows):
    lang = expr("CASE WHEN doc_id != 7 THEN 'xx' END")
    make_documents_df(spark, document_rows).withColumn("lang", lang).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_documents_df(spark, benchmark_rows).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_the_rest(spark, tmp_path):
    question = generate_text(50, 25)
    rows = [
        *((n, generate_text(n, 200)) for n in range(10)),
        (10, generate_text(1, 200)),
        (11, generate_text(2, 200) + "\n"),
        (12, replace_random_words(generate_text(3, 200), 1, 2)),
        (13, f"{generate_text(13, 80)} {question} {generate_text(14, 80)}"),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_tables(spark, tmp_path, rows, [(1, question), (None, None)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages,
        ([-5, 1001, 1002, 1004], [2, 10, 1007, 1008], [12], [13]),
        strict=True,
    ):
        filtered_df = materialize_to_scratch(stage(spark, docs, data_dir))
        assert (
            filtered_df.schema == docs.schema
            and filtered_df.count() == docs.count() - len(dropped_ids)
        )
        assert (
            sorted(row.doc_id for row in docs.exceptAll(filtered_df).collect())
            == dropped_ids
        )
        docs = filtered_df
    assert {row.doc_id for row in pack(spark, docs, data_dir).collect()} == {
        row.doc_id for row in docs.collect()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    question = generate_text(50, 25)
    rows = [
        (1, generate_text(1, 900)),
        (2, generate_text(2, 200)),
        (3, generate_text(2, 200)),
        (4, "1234"),
        (5, f"{generate_text(5, 80)} {question}"),
    ]
    data_dir = write_tables(spark, tmp_path, rows, [(1, question)])
    output_dir = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn(
            "text", raise_error("a failure made up for the test").cast("string")
        )

    def inject_stage_failures(*names):
        patched_stages = [
            (name, failing_stage if name in names else stage) for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)

    inject_stage_failures("near_dedup")
    with pytest.raises(Exception, match="made up for the test"):
        corpus_pipeline.write_corpus(spark, data_dir, output_dir)
    inject_stage_failures("language_id", "exact_dedup")
    *stage_outputs, sequences = corpus_pipeline.write_corpus(
        spark, data_dir, output_dir
    ).values()

    assert [df.count() for df in stage_outputs] == [4, 3, 3, 2]
    sequences = sequences.collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {1, 2}
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 2048 for row in sequences)

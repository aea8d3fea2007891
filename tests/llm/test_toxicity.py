from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length

from ledgerlake.llm import queries
from ledgerlake.llm.sampling import sample_per_label
from ledgerlake.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    join_query_to_source,
    make_documents_df,
    generate_text,
)


def test_predicts_held_out_labels(spark, data_root):
    docs = queries.read_table(spark, str(data_root / "sf0.1"), "documents")
    scores_pdf = (
        join_query_to_source(
            "labels", queries.toxicity_scores, spark, data_root / "sf0.1"
        )
        .join(docs, "doc_id")
        .toPandas()
    )
    words = scores_pdf.text.map(lambda text: set(re.findall(r"\w+", text.lower())))
    clean_counts, toxic_counts = (
        Counter(words[~scores_pdf.held_out & (scores_pdf.toxic == label)].explode())
        for label in (0, 1)
    )
    toxic_keywords = {
        word
        for word, count in toxic_counts.items()
        if count >= max(5, 4 * clean_counts[word])
    }

    # A few documents are labelled toxic even though their text has no distinguishing features.
    held_out_toxic = scores_pdf.held_out & (scores_pdf.toxic == 1)
    assert (
        scores_pdf.predicted[
            held_out_toxic & ~words.map(toxic_keywords.isdisjoint)
        ].mean()
        >= 0.95
    )
    assert scores_pdf.predicted[held_out_toxic].mean() >= 0.9
    assert (
        scores_pdf.predicted[scores_pdf.held_out & (scores_pdf.toxic == 0)].mean()
        <= 0.01
    )


def test_detects_insult_variants_and_scores_edge_case_rows(spark):
    # "Blorgwump" is an insult made up for this test.
    rows = [
        (n, generate_text(n, 40) + " blorgwump" * 2 * (n % 4 == 0)) for n in range(200)
    ]
    docs = make_documents_df(
        spark, [*rows, rows[0], (201, None), (202, "blorgwump"), (None, "blorgwump")]
    )
    model = fit_toxicity(
        docs,
        docs.withColumn("toxic", expr("IF(doc_id = 202, NULL, int(doc_id % 4 = 0))")),
    )
    eval_rows = [
        (1, generate_text(900, 30) + " BLORGWUMPS, blorgwumpish!"),
        *EDGE_CASE_ROWS,
    ]
    scored_rows = model.with_scores(make_documents_df(spark, eval_rows)).collect()
    assert len(scored_rows) == len(eval_rows)
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) == (
            row.doc_id == 1
        )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1


@pytest.mark.parametrize(
    ("rows", "predicted"),
    [([], 0), ([(0, "kind")], 0), ([(1, "rude")], 1), ([(0, ""), (1, None)], 0)],
)
def test_prediction_is_constant_without_examples_of_both_classes(
    spark, rows, predicted
):
    model = fit_toxicity(
        make_documents_df(spark, rows),
        make_documents_df(spark, rows).withColumn("toxic", col("doc_id")),
    )
    assert {
        row.predicted
        for row in model.with_scores(
            make_documents_df(spark, [(1, "any"), (2, None)])
        ).collect()
    } == {predicted}
    assert model.with_scores(make_documents_df(spark, [])).collect() == []


def test_sample_respects_byte_budget_and_retains_rare_labels(spark):
    docs = make_documents_df(
        spark,
        [(n, generate_text(n, 20)) for n in range(2000)]
        + [(-1, generate_text(-1, 50_000))],
    )
    sample_df = sample_per_label(docs, col("doc_id") < 0, 20_000)
    bytes_by_label = dict(
        sample_df.groupBy("label").agg(F.sum(octet_length("text"))).collect()
    )
    assert (
        bytes_by_label["false"] == pytest.approx(20_000, rel=0.25)
        and bytes_by_label["true"] > 0
    )

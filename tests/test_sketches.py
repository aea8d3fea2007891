"""Tests that sketches and samples stay within their error bounds relative to exact results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlake.operators.sampling import stratified_sample
from ledgerlake.plans import sketches
from ledgerlake.queries import estimates
from ledgerlake.queries.statements import load_statement
from tests.comparing import as_arrow, assert_same_rows, connect_duckdb, to_sorted_tuples


@pytest.fixture(params=["large", "awkward"])
def folder(request, books, data_root) -> str:
    return books.get(request.param, str(data_root / "sf0.1"))


def test_active_customers(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT branch_id_trans, date_trunc('month', event_time)::DATE AS month, count(DISTINCT customer_id_trans)
        FROM ({load_statement("timed_transactions")})
        WHERE customer_id_trans IS NOT NULL AND branch_id_trans IS NOT NULL AND event_time IS NOT NULL
        GROUP BY CUBE (branch_id_trans, month)""")
    expected = {(branch, month): count for branch, month, count in exact.fetchall()}
    actual = {
        row[:2]: row[2]
        for row in to_sorted_tuples(estimates.approx_active_customers(spark, folder))
    }

    assert actual.keys() == expected.keys()
    assert (
        np.mean(
            [
                abs(actual[key] - count) <= max(0.05 * count, 2)
                for key, count in expected.items()
            ]
        )
        >= 0.99
    )
    assert all(
        abs(actual[key] - count) <= max(0.15 * count, 3)
        for key, count in expected.items()
    )


def test_amount_percentiles(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT currency, channel, list(amount ORDER BY amount) FROM ({load_statement("current_transactions")})
        WHERE amount IS NOT NULL GROUP BY ALL""")
    amounts_by_group = {
        (currency, channel): np.array(amounts)
        for currency, channel, amounts in exact.fetchall()
    }
    actual = to_sorted_tuples(estimates.approx_amount_percentiles(spark, folder))

    assert len(actual) == len(amounts_by_group)
    for currency, channel, count, *percentiles in actual:
        amounts = amounts_by_group[currency, channel]
        assert count == len(amounts) and percentiles == sorted(percentiles)
        for quantile, value in zip(sketches.QUANTILES.values(), percentiles):
            ranks = np.flatnonzero(amounts == value) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.0005 * count + 1


def test_busiest_customers(spark, folder):
    exact = connect_duckdb(folder).sql(
        """
        SELECT branch_id_trans, customer_id_trans, count(*), sum(count(*)) OVER (PARTITION BY branch_id_trans)
        FROM raw_transactions WHERE branch_id_trans IS NOT NULL AND customer_id_trans IS NOT NULL GROUP BY 1, 2"""
    )
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(estimates.approx_busiest_customers(spark, folder))
    }

    assert {
        key for key, (count, total) in expected.items() if count > 0.02 * total
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        count, expected_total = expected[key]
        assert (
            total == expected_total
            and count >= 0.01 * total
            and abs(estimate - count) <= 0.005 * total
        )


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    customer_expr = "CASE WHEN id % 1000 < 21 THEN 'busy' WHEN id % 1000 < 30 THEN 'quiet' ELSE string(id) END"
    df = spark.range(0, 400_000, 1, 16).selectExpr(
        "'B1' AS branch_id_trans", f"{customer_expr} AS customer_id_trans"
    )
    [(_, customer_id, estimate, total)] = to_sorted_tuples(
        sketches.find_heavy_hitters(df)
    )
    assert customer_id == "busy" and abs(estimate - 8400) <= 0.005 * total


def test_audit_sample_has_exact_size_and_is_unbiased(spark, folder):
    conn = connect_duckdb(folder)
    conn.register("drawn", as_arrow(estimates.audit_sample(spark, folder)))
    conn.execute(
        f"""
        CREATE TABLE ranked AS
        SELECT transaction_id, branch_id_trans, customer_id_trans, amount, timestamp, count(*) OVER branch AS size,
            (row_number() OVER (branch ORDER BY transaction_id) - 0.5) / count(*) OVER branch AS place
        FROM ({load_statement("current_transactions")}) WINDOW branch AS (PARTITION BY branch_id_trans)"""
    )

    mismatch_sql = "SELECT * EXCLUDE (sample_weight) FROM drawn EXCEPT ALL SELECT * EXCLUDE (size, place) FROM ranked"
    assert conn.sql(mismatch_sql).fetchall() == []
    strata = conn.sql(
        """
        SELECT size, count(sample_weight), min(sample_weight), max(sample_weight)
        FROM ranked LEFT JOIN drawn USING (transaction_id) GROUP BY ranked.branch_id_trans, size"""
    )
    for stratum_size, sample_size, min_weight, max_weight in strata.fetchall():
        assert (
            sample_size == math.ceil(stratum_size / 100)
            and min_weight == max_weight == stratum_size / sample_size
        )
    rank_stats = conn.sql(
        "SELECT avg(place), count(*) FROM ranked JOIN drawn USING (transaction_id)"
    )
    [(mean_relative_rank, sample_size)] = rank_stats.fetchall()
    assert abs(mean_relative_rank - 0.5) <= 1.5 / math.sqrt(sample_size)


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(50_000).selectExpr("id", "IF(id < 40000, NULL, id % 3) AS stratum")
    sample_df = stratified_sample(df, ["stratum"], "id", 100)
    assert sample_df.count() == 400 + 3 * 34
    assert_same_rows(
        sample_df, stratified_sample(df.repartition(7), ["stratum"], "id", 100)
    )
    assert to_sorted_tuples(sample_df) != to_sorted_tuples(
        stratified_sample(df, ["stratum"], "id", 100, seed=1)
    )

"""Test the ML models for accuracy on held-out data and for absence of data leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerlake.models import customers, forecasts, transactions
from ledgerlake.models.linear import fit_linear, fit_logistic
from ledgerlake.queries import estimates
from ledgerlake.queries.book import BatchDataset
from ledgerlake.queries.statements import load_statement
from ledgerlake.sources.folders import materialize
from tests.comparing import as_arrow, assert_same_rows, connect_duckdb
from tests.rows import table

FROM_TIMESTAMPED_SQL = (
    "FROM t WHERE customer_id_trans IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"
)
THIRD_QUARTER_FILTER = "date_trunc('quarter', timestamp) = DATE '2024-07-01'"
FOURTH_QUARTER_FILTER = "date_trunc('quarter', timestamp) = DATE '2024-10-01'"

# For each query: its prediction column with the valid range, and reference SQL for all other columns.
OUTPUT_EXPECTATIONS = {
    "fraud_model_scores": (
        ("fraud_probability", 0, 1),
        """SELECT transaction_id, is_fraud, (is_fraud IS NOT NULL AND timestamp < '2024-09-01') IS TRUE AS is_training
        FROM t LEFT JOIN verdicts USING (transaction_id)""",
    ),
    "pattern_anomaly_scores": (
        ("anomaly_score", 0, np.inf),
        "SELECT transaction_id, is_fraud FROM t LEFT JOIN verdicts USING (transaction_id)",
    ),
    "behaviour_segments": (
        ("segment", 0, 4),
        """SELECT customer_id_trans, count(*) AS transaction_count, coalesce(avg(abs(amount)), 0) AS mean_size
        FROM t WHERE customer_id_trans IS NOT NULL GROUP BY ALL""",
    ),
    "inactivity_forecast": (
        ("inactive_probability", 0, 1),
        f"""SELECT customer_id_trans, NOT bool_or({FOURTH_QUARTER_FILTER}) AS went_inactive
        {FROM_TIMESTAMPED_SQL} HAVING bool_or({THIRD_QUARTER_FILTER})""",
    ),
    "customer_value_forecast": (
        ("predicted_spend", 0, np.inf),
        f"""SELECT customer_id_trans, sum(if({THIRD_QUARTER_FILTER} AND amount > 0, amount, 0)) AS previous_spend,
            sum(if({FOURTH_QUARTER_FILTER} AND amount > 0, amount, 0)) AS actual_spend
        {FROM_TIMESTAMPED_SQL} HAVING min(timestamp) < '2024-10-01'""",
    ),
    "credit_score_estimates": (
        ("estimated_score", -np.inf, np.inf),
        "SELECT customer_id, credit_score FROM c",
    ),
}


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positive = labels.astype(bool)
    n_pos, n_neg = positive.sum(), (~positive).sum()
    return (scores.rank()[positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def root_mean_square(values: pd.Series) -> float:
    return float(np.sqrt((values**2).mean()))


def to_series_by_key(df, column: str) -> pd.Series:
    return df.toPandas().set_index(df.columns[0])[column].sort_index()


@pytest.fixture(scope="module")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def current(spark, medium):
    return materialize(BatchDataset(spark, medium).current_transactions())


@pytest.mark.parametrize("name", OUTPUT_EXPECTATIONS)
def test_every_row_of_edge_case_dataset_gets_finite_prediction(spark, books, name):
    (prediction_col, min_value, max_value), sql = OUTPUT_EXPECTATIONS[name]
    result = as_arrow(getattr(estimates, name)(spark, books["awkward"]))
    inputs = {
        "t": "current_transactions",
        "c": "current_customers",
        "verdicts": "verdicts",
    }
    ctes = ", ".join(
        f"{alias} AS ({load_statement(source)})" for alias, source in inputs.items()
    )

    assert_same_rows(
        result.drop(prediction_col),
        connect_duckdb(books["awkward"]).sql(f"WITH {ctes} {sql}").to_arrow_table(),
    )
    predictions = result[prediction_col].to_pandas()
    assert (
        np.isfinite(predictions).all()
        and predictions.between(min_value, max_value).all()
    )


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.8), ("sf0.1", 0.85)])
def test_fraud_model_meets_min_auc_on_held_out_data(spark, data_root, scale, least):
    scores = estimates.fraud_model_scores(spark, str(data_root / scale))
    held_out = scores.where("is_fraud IS NOT NULL AND NOT is_training").toPandas()
    assert area_under_roc(held_out.fraud_probability, held_out.is_fraud) >= least


def test_fraud_model_ignores_labels_after_training_cutoff(spark, medium, current):
    reviews = BatchDataset(spark, medium).fraud_reviews()
    train_reviews = reviews.join(
        current.where(col("timestamp") < estimates.TRAINING_CUTOFF),
        "transaction_id",
        "left_semi",
    )
    with_all_labels, with_train_labels = (
        to_series_by_key(
            transactions.predict_fraud_probabilities(
                current, labels, estimates.TRAINING_CUTOFF
            ),
            "fraud_probability",
        )
        for labels in (reviews, train_reviews)
    )
    pd.testing.assert_series_equal(
        with_all_labels, with_train_labels, rtol=0, atol=1e-9
    )


def test_unsupervised_anomaly_scores_meet_min_auc(spark, medium):
    labelled = (
        estimates.pattern_anomaly_scores(spark, medium)
        .where("is_fraud IS NOT NULL")
        .toPandas()
    )
    assert area_under_roc(labelled.anomaly_score, labelled.is_fraud) >= 0.75


def test_anomaly_scores_do_not_depend_on_labels(spark, medium, current):
    reviews = BatchDataset(spark, medium).fraud_reviews()
    flipped = reviews.where("review_id % 2 = 0").withColumn(
        "is_fraud", ~col("is_fraud")
    )
    before, after = (
        to_series_by_key(transactions.score_anomalies(current, labels), "anomaly_score")
        for labels in (reviews, flipped)
    )
    pd.testing.assert_series_equal(before, after, rtol=0, atol=1e-9)


def test_behaviour_clusters_are_compact_and_converged(spark, medium, current):
    segments = (
        estimates.behaviour_segments(spark, medium)
        .toPandas()
        .set_index("customer_id_trans")
    )
    pdf = current.toPandas()
    channel_shares = (
        pd.get_dummies(pdf.channel.str.strip())[list(customers.CHANNELS)]
        .groupby(pdf.customer_id_trans)
        .mean()
    )
    features = np.log1p(segments[["transaction_count", "mean_size"]]).join(
        channel_shares
    )
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(segments.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), segments.segment]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert assigned_distances.sum() <= 0.55 * (points.to_numpy() ** 2).sum()
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.7), ("sf0.1", 0.75)])
def test_inactivity_forecast_meets_min_auc(spark, data_root, scale, least):
    forecast = estimates.inactivity_forecast(spark, str(data_root / scale)).toPandas()
    assert (
        area_under_roc(forecast.inactive_probability, forecast.went_inactive) >= least
    )


def test_spend_forecast_beats_previous_quarter_baseline(spark, medium):
    log_spend = np.log1p(
        estimates.customer_value_forecast(spark, medium)
        .drop("customer_id_trans")
        .toPandas()
    )
    baseline_rmse = root_mean_square(log_spend.previous_spend - log_spend.actual_spend)
    assert (
        root_mean_square(log_spend.predicted_spend - log_spend.actual_spend)
        <= 0.95 * baseline_rmse
    )


@pytest.mark.parametrize(
    ("forecast", "column"),
    [
        (forecasts.inactivity, "inactive_probability"),
        (forecasts.spend, "predicted_spend"),
    ],
)
def test_forecasts_ignore_data_from_target_quarter(current, forecast, column):
    history = current.where(col("timestamp") < estimates.FORECAST_START)
    with_all, with_history = (
        to_series_by_key(forecast(df, estimates.FORECAST_START), column)
        for df in (current, history)
    )
    pd.testing.assert_series_equal(with_all, with_history, rtol=1e-7, atol=1e-9)


def test_forecast_rejects_mid_month_start_date(current):
    with pytest.raises(ValueError, match="first of a month"):
        forecasts.spend(current, date(2024, 10, 15))


def test_credit_estimates_beat_mean_baseline(spark, medium):
    scored = estimates.credit_score_estimates(spark, medium).dropna().toPandas()
    assert root_mean_square(
        scored.estimated_score - scored.credit_score
    ) <= 0.95 * scored.credit_score.std(ddof=0)


def test_credit_estimate_does_not_leak_customers_own_score(spark, medium, current):
    customers_df = BatchDataset(spark, medium).current_customers()
    customer_id = (
        customers_df.where("credit_score IS NOT NULL")
        .agg(F.min("customer_id"))
        .first()[0]
    )
    modified_df = customers_df.withColumn(
        "credit_score", expr(f"IF(customer_id = '{customer_id}', 5000, credit_score)")
    )
    before, after = (
        to_series_by_key(
            customers.estimate_credit_scores(df, current, date(2025, 1, 1)),
            "estimated_score",
        )
        for df in (customers_df, modified_df)
    )
    assert after[customer_id] == pytest.approx(before[customer_id], abs=1e-6)
    assert not np.allclose(before, after)


def test_linear_model_recovers_weights_and_treats_null_as_zero(spark):
    df = table(spark, x=[None, 1.0, 2.0, 3.0], y=[1.0, 3.0, 5.0, 7.0])
    model = fit_linear(df, {"x": "x"}, "y", penalty=1e-9)
    assert [row[0] for row in df.select(model.prediction).collect()] == pytest.approx(
        [1, 3, 5, 7]
    )


def test_logistic_model_with_single_class_predicts_smoothed_rate(spark):
    df = table(spark, x=[1.0, 2.0], y=[False, False])
    assert df.select(fit_logistic(df, {"x": "x"}, "y").probability).first()[
        0
    ] == pytest.approx(0.25)

"""Customer segmentation and credit score estimation from transaction behaviour."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, when

from ledgerlake.feeds import CUSTOMER_FK
from ledgerlake.functions.values import all_not_null
from ledgerlake.models.linear import fit_linear
from ledgerlake.session import run_concurrently
from ledgerlake.sources.folders import materialize

CHANNELS = ("atm", "web", "mobile", "branch", "pos")
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer")
CURRENCIES = ("EUR", "GBP", "INR", "AUD", "JPY")


def _value_proportions(expression: str, values: tuple[str, ...]) -> list[Column]:
    """Build one aggregate per value, giving the fraction of all rows where `expression` equals it."""
    return [
        expr(f"avg(int({expression} <=> '{value}')) AS {value.lower()}_share")
        for value in values
    ]


def behaviour_segments(
    transactions: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster customers with k-means on transaction count, mean absolute amount and channel mix.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is used.
    """
    customers = materialize(
        transactions.where(all_not_null(CUSTOMER_FK))
        .groupBy(CUSTOMER_FK)
        .agg(
            count("*").alias("transaction_count"),
            expr("coalesce(avg(abs(amount)), 0) AS mean_size"),
            *_value_proportions("trim(channel)", CHANNELS),
        )
    )
    output_columns = [CUSTOMER_FK, "transaction_count", "mean_size"]
    if customers.isEmpty():
        return customers.select(*output_columns, lit(0).alias("segment"))

    features = [
        "log1p(transaction_count)",
        "log1p(mean_size)",
        *[f"{channel}_share" for channel in CHANNELS],
    ]
    vectors = customers.select(
        *output_columns, _standardize_features(customers, features).alias("features")
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segment")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        customers.sparkSession,
        *[partial(estimator.fit, vectors) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def _standardize_features(df: DataFrame, features: list[str]) -> Column:
    """Return a vector of the features scaled to zero mean and unit variance over `df`. Constant features become 0."""
    moments = df.selectExpr(
        *[f"array(avg({feature}), stddev_pop({feature}))" for feature in features]
    ).first()
    scaled = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    return array_to_vector(array(*scaled))


def estimate_credit_scores(
    customers: DataFrame, transactions: DataFrame, as_of_date: date, num_folds: int = 5
) -> DataFrame:
    """Estimate each customer's credit score from their transaction behaviour and tenure.

    Customers are assigned to folds by a hash of their id, and each fold is scored by a model trained on the other
    folds. These out-of-fold predictions avoid target leakage, so their error is measured out of sample.
    """
    behaviour = transactions.groupBy(col(CUSTOMER_FK).alias("customer_id")).agg(
        count("*").alias("rows"),
        expr("avg(log1p(abs(amount))) AS usual_size"),
        *_value_proportions("lower(trim(status))", ("failed",)),
        *_value_proportions("trim(channel)", CHANNELS),
        *_value_proportions("lower(transaction_type)", TRANSACTION_TYPES),
        *_value_proportions("upper(trim(currency))", CURRENCIES),
    )
    customer_features = materialize(
        customers.select("customer_id", "credit_score", "join_date")
        .withColumn("fold", expr(f"pmod(xxhash64(customer_id), {num_folds})"))
        .join(behaviour, "customer_id", "left")
    )
    # Averages over few transactions are noisy, so shrink them towards zero based on the transaction count.
    shrinkage_factor = "rows / (rows + 3)"
    features = {
        "evidence": shrinkage_factor,
        "years": f"greatest(least(datediff(DATE '{as_of_date}', join_date) / 365, 40), 0) * int(join_date IS NOT NULL)",
        "no_join_date": "join_date IS NULL",
        "frequent_failures": "failed_share * rows / (rows + 30)",
        "much_evidence": "rows / (rows + 30)",
        **{name: f"{name} * {shrinkage_factor}" for name in behaviour.columns[2:]},
    }
    labelled = customer_features.where(all_not_null("credit_score"))
    fit_tasks = [
        partial(fit_linear, labelled.where(f"fold != {fold}"), features, "credit_score")
        for fold in range(num_folds)
    ]
    models = run_concurrently(customers.sparkSession, *fit_tasks)
    prediction = coalesce(
        *[
            when(col("fold") == fold, model.prediction)
            for fold, model in enumerate(models)
        ]
    )
    return customer_features.select(
        "customer_id", "credit_score", prediction.alias("estimated_score")
    )

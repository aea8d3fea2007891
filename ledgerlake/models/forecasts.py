"""Customer inactivity and spend forecasts for the three months starting at a given date.

Models are trained on historical snapshots: features are computed as of the start of each recent quarter,
and labels come from activity during that quarter. Transactions on or after the forecast date only populate
the evaluation columns; they never leak into features or training labels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, expr, greatest, least, lit

from ledgerlake.feeds import CUSTOMER_FK
from ledgerlake.functions.values import all_not_null
from ledgerlake.models.linear import fit_linear, fit_logistic
from ledgerlake.sources.folders import materialize

TRAINING_QUARTERS = 3

# Cap log-scale predictions to avoid overflow: exp(709) is just below the largest double.
_MAX_LOG_VALUE = 709

_LOG_QUARTERLY_RATE = "log1p(3 * all_count / least(known_months, 12))"

ACTIVITY_FEATURES = {
    "last_month": "log1p(month_count)",
    "last_quarter": "log1p(quarter_count)",
    "quarter_before": "log1p(half_year_count - quarter_count)",
    "usual_rate": _LOG_QUARTERLY_RATE,
    "idle_days": "log1p(least(idle_days, 365))",
    "missed_transactions": "log1p(least(idle_days, 365) * half_year_count / (30 * least(known_months, 6)))",
    "active_months": "recent_months",
    "new": "known_months <= 3",
}
SPEND_FEATURES = {
    **ACTIVITY_FEATURES,
    "active": "quarter_count > 0",
    "last_quarter_spend": "log1p(quarter_spend)",
    "usual_spend": "log1p(3 * all_spend / least(known_months, 12))",
    "usual_size": "usual_size",
    "usual_size_by_rate": f"usual_size * least({_LOG_QUARTERLY_RATE}, 2)",
    "usual_size_by_activity": "usual_size * recent_months",
}


def inactivity(
    transactions: DataFrame, as_of: date, training_quarters: int = TRAINING_QUARTERS
) -> DataFrame:
    """Predict the probability that each customer active last quarter has no transactions next quarter.

    The model is trained on each of the last `training_quarters`, with features from the preceding history.
    """
    active_snapshots = _build_quarterly_snapshots(
        transactions, as_of, training_quarters
    ).where("quarter_count > 0")
    model = fit_logistic(
        active_snapshots.where("quarters_back > 0"), ACTIVITY_FEATURES, "next_count = 0"
    )
    return active_snapshots.where("quarters_back = 0").select(
        CUSTOMER_FK,
        expr("next_count = 0 AS went_inactive"),
        model.probability.alias("inactive_probability"),
    )


def spend(
    transactions: DataFrame, as_of: date, training_quarters: int = TRAINING_QUARTERS
) -> DataFrame:
    """Predict each customer's spend (sum of positive amounts) next quarter, using a log-scale regression.

    The model is trained on each of the last `training_quarters`, with features from the preceding history.
    """
    snapshots = _build_quarterly_snapshots(transactions, as_of, training_quarters)
    model = fit_linear(
        snapshots.where("quarters_back > 0"), SPEND_FEATURES, "log1p(next_spend)"
    )
    log_spend = least(greatest(model.prediction, lit(0)), lit(_MAX_LOG_VALUE))
    return snapshots.where("quarters_back = 0").select(
        CUSTOMER_FK,
        col("quarter_spend").alias("previous_spend"),
        col("next_spend").alias("actual_spend"),
        expm1(log_spend).alias("predicted_spend"),
    )


def _build_quarterly_snapshots(
    transactions: DataFrame, as_of: date, training_quarters: int
) -> DataFrame:
    """Build one row per quarter start (`quarters_back` from `as_of`) for each customer with prior history."""
    if as_of.day != 1:
        raise ValueError(f"Forecasts start on the first of a month, not on {as_of}")
    monthly_totals = (
        transactions.where(all_not_null(CUSTOMER_FK, "timestamp"))
        .groupBy(
            CUSTOMER_FK,
            expr(
                f"int(months_between(DATE '{as_of}', trunc(timestamp, 'month'))) AS months_back"
            ),
        )
        .agg(
            count("*").alias("rows"),
            expr("sum(greatest(amount, 0)) AS spend"),
            expr("sum(log1p(greatest(amount, 0))) AS size"),
            F.max("timestamp").alias("latest"),
        )
    )

    def sum_over_months(column: str, months_ago: str) -> str:
        return f"sum(IF(ago {months_ago}, {column}, 0))"

    aggregations = {
        "month_count": sum_over_months("rows", "= 1"),
        "quarter_count": sum_over_months("rows", "BETWEEN 1 AND 3"),
        "half_year_count": sum_over_months("rows", "BETWEEN 1 AND 6"),
        "all_count": sum_over_months("rows", "BETWEEN 1 AND 12"),
        "quarter_spend": sum_over_months("spend", "BETWEEN 1 AND 3"),
        "all_spend": sum_over_months("spend", "BETWEEN 1 AND 12"),
        "usual_size": f"try_divide({sum_over_months('size', '> 0')}, {sum_over_months('rows', '> 0')})",
        "recent_months": "count_if(ago BETWEEN 1 AND 3)",
        "known_months": "max(ago)",
        "idle_days": f"datediff(add_months(DATE '{as_of}', -3 * quarters_back), max(IF(ago > 0, latest, NULL)))",
        "next_count": sum_over_months("rows", "BETWEEN -2 AND 0"),
        "next_spend": sum_over_months("spend", "BETWEEN -2 AND 0"),
    }
    return materialize(
        monthly_totals.selectExpr(
            "*", f"explode(sequence(0, {training_quarters})) AS quarters_back"
        )
        .withColumn("ago", expr("months_back - 3 * quarters_back"))
        .groupBy(CUSTOMER_FK, "quarters_back")
        .agg(
            *[
                expr(f"{expression} AS {name}")
                for name, expression in aggregations.items()
            ]
        )
        .where("known_months > 0")
    )

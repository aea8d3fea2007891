"""Convert amounts to USD at the exchange rate in effect on the transaction date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    date_sub,
    expr,
    isnull,
    lead,
)

from ledgerlake.feeds import CUSTOMER_FK
from ledgerlake.functions.values import normalize_currency_code
from ledgerlake.operators.joins import lookup_join

BASE_CURRENCY = "USD"


def with_usd_amount(transactions: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add `usd_amount` using the latest rate on or before the transaction date, or null if there is none.

    Only positive rates are used, keeping the highest per currency and day. Rates are forward-filled daily
    until the next quote, so the lookup is an equi-join that matches at most one row per transaction.
    """
    currency_code = normalize_currency_code("currency").alias("code")
    quotes = (
        fx_rates.where("usd_rate > 0 AND NOT isnan(usd_rate)")
        .groupBy(currency_code, "rate_date")
        .agg(F.max("usd_rate").alias("usd_rate"))
    )
    next_quote_date = lead("rate_date").over(
        Window.partitionBy("code").orderBy("rate_date")
    )
    daily_rates = quotes.withColumn(
        "until", coalesce(date_sub(next_quote_date, 1), "rate_date")
    ).selectExpr("code", "explode(sequence(rate_date, until)) AS rate_day", "usd_rate")
    last_quote_dates = quotes.groupBy("code").agg(
        F.max("rate_date").alias("last_quote")
    )
    with_rate_day = lookup_join(
        transactions.select("*", currency_code), last_quote_dates, ["code"], "left"
    ).withColumn(
        "rate_day",
        expr("IF(date(timestamp) > last_quote, last_quote, date(timestamp))"),
    )
    return lookup_join(with_rate_day, daily_rates, ["code", "rate_day"], "left").select(
        *transactions.columns,
        expr(f"amount * IF(code = '{BASE_CURRENCY}', 1, usd_rate) AS usd_amount"),
    )


def compute_usd_spend(transactions: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute each customer's total USD spend, with counts of converted and unconverted transactions."""
    return (
        with_usd_amount(transactions, fx_rates)
        .groupBy(CUSTOMER_FK)
        .agg(
            count("usd_amount").alias("converted_count"),
            count_if(isnull("usd_amount")).alias("unconverted_count"),
            F.sum("usd_amount").alias("total_usd"),
        )
    )

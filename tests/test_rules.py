"""Test boundary cases of cleaning steps and business rules, using synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from ledgerlake.feeds import BRANCHES, CUSTOMERS, TRANSACTIONS
from ledgerlake.functions.times import as_utc, parse_time
from ledgerlake.plans import flags, fraud, metrics, silver
from ledgerlake.plans.current import TRANSACTION_VERSIONING
from ledgerlake.plans.customers import normalize_addresses
from ledgerlake.plans.enrichment import enrich
from ledgerlake.plans.segments import assign_segments
from ledgerlake.rules import FraudRules, SegmentRules
from tests.comparing import to_sorted_tuples
from tests.rows import (
    parse_datetime,
    make_branch,
    make_customer,
    make_bronze_df,
    table,
    transaction,
)

CURRENT_TIME = parse_datetime("2024-03-31 06:00")


@pytest.fixture
def silver_customers(spark):
    return lambda *rows: silver.clean_customers(make_bronze_df(spark, CUSTOMERS, rows))


@pytest.fixture
def silver_transactions(spark):
    return lambda *rows, **options: silver.clean_transactions(
        make_bronze_df(spark, TRANSACTIONS, rows), **options
    )


@pytest.fixture
def enriched(spark, silver_customers, silver_transactions):
    branches = silver.clean_branches(make_bronze_df(spark, BRANCHES, [make_branch()]))
    return lambda *rows: enrich(
        silver_transactions(*rows), silver_customers(make_customer()), branches
    )


@pytest.fixture
def current(spark):
    return lambda *rows: TRANSACTION_VERSIONING.current(
        make_bronze_df(spark, TRANSACTIONS, rows)
    )


def ids(df) -> list[str]:
    return sorted(row.transaction_id for row in df.collect())


@pytest.mark.parametrize(
    ("address", "positional", "tidy"),
    [
        (
            "1 A St, Bex, AV 01970",
            (" Bex", "AV", 1970),
            ("1 A St", "Bex", "AV", "01970"),
        ),
        ("1 A St,Bex,AV 01970", ("Bex", "01970", 0), ("1 A St", "Bex", "AV", "01970")),
        (
            "1 A St, Apt 2,Bex , av 01970-1234",
            (" Apt 2", "", 0),
            ("1 A St, Apt 2", "Bex", "AV", "01970-1234"),
        ),
        ("PO Box 9", ("Unknown", "Unknown", 0), (None,) * 4),
        (None, ("Unknown", "Unknown", 0), (None,) * 4),
    ],
)
def test_address_parsing(spark, silver_customers, address, positional, tidy):
    row = make_customer(address=address)
    assert to_sorted_tuples(
        silver_customers(row).select("city", "state", "zip_code")
    ) == [positional]
    assert (
        to_sorted_tuples(normalize_addresses(make_bronze_df(spark, CUSTOMERS, [row])))[
            0
        ][2:]
        == tidy
    )


def test_credit_band_boundaries_and_null_score(silver_customers):
    scores = [None, 299, 300, 599, 600, 699, 700, 799, 800]
    df = silver_customers(*[make_customer(credit_score=score) for score in scores])
    bands = [
        band
        for _, band in to_sorted_tuples(
            df.select("credit_score", "credit_score_category")
        )
    ]
    assert bands == [
        "very poor",
        "very poor",
        "poor",
        "poor",
        "fair",
        "fair",
        "good",
        "good",
        "excellent",
    ]


def test_phone_keeps_only_digits_and_null_becomes_empty_string(silver_customers):
    df = silver_customers(
        make_customer(phone="+1 (555) 010-2000 x7"), make_customer(phone=None)
    )
    assert to_sorted_tuples(df.select("phone")) == [("",), ("155501020007",)]


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
@pytest.mark.parametrize("ansi", [True, False])
def test_timestamp_parsing_is_strict_regardless_of_session_config(
    spark, configure, policy, ansi
):
    configure(
        {"spark.sql.legacy.timeParserPolicy": policy, "spark.sql.ansi.enabled": ansi}
    )
    invalid = [
        "5-3-2024 09:05",
        "31-02-2024 10:00",
        "01-03-2024 24:00",
        "01-03-2024 10:00:00",
        "01-03-2024 10:00\n",
        None,
    ]
    parsed = table(spark, text=["29-02-2024 23:59", *invalid]).select(
        parse_time("text").alias("time")
    )
    assert to_sorted_tuples(parsed) == [(parse_datetime("2024-02-29 23:59"),)] + [
        (None,)
    ] * len(invalid)


def test_as_utc_assumes_utc_unless_timezone_is_given():
    assert (
        as_utc(parse_datetime("2024-01-01 06:00"))
        == as_utc(parse_datetime("2024-01-01 11:30+05:30"))
        == parse_datetime("2024-01-01 06:00+00:00")
    )


def test_deduplication_compares_raw_rows_including_load_time(silver_transactions):
    df = silver_transactions(
        transaction(),
        transaction(),
        transaction(channel="WEB"),
        transaction(loaded="2024-03-02 20:00"),
    )
    assert to_sorted_tuples(df.select("channel", "extract_time_ist")) == [
        ("web", parse_datetime("2024-03-02 06:30")),
        ("web", parse_datetime("2024-03-02 06:30")),
        ("web", parse_datetime("2024-03-03 01:30")),
    ]


def test_missing_values_are_filled_before_deduplication(silver_transactions):
    rows = [
        transaction(channel=None, amount=float("nan")),
        transaction(channel="Unknown", amount=None),
    ]
    assert silver_transactions(*rows).count() == 2
    assert to_sorted_tuples(
        silver_transactions(*rows, fill=True).select("channel", "amount")
    ) == [("unknown", 0.0)]


def test_segment_thresholds(silver_transactions, silver_customers):
    def customer_joined_on(customer_id: str, join_date: date) -> dict:
        return make_customer(customer_id, join_date=f"{join_date:%d-%m-%Y}")

    transactions = silver_transactions(
        *[
            transaction(f"T{n}", "on the limit", amount=amount)
            for n, amount in enumerate([0.1, 0.2, 9999.7])
        ],
        transaction(customer="over the limit", amount=10000.01),
        transaction(customer="just active", timestamp="31-12-2023 00:00"),
        transaction(customer="just inactive", timestamp="30-12-2023 23:59"),
    )
    customers = silver_customers(
        customer_joined_on("just new", date(2024, 2, 29)),
        customer_joined_on("not new", date(2024, 2, 28)),
        customer_joined_on("not loyal", CURRENT_TIME.date() - timedelta(1825)),
        customer_joined_on("just loyal", CURRENT_TIME.date() - timedelta(1826)),
        make_customer("sound", credit_score=600),
        make_customer("unscored", credit_score=None),
    )
    segments = assign_segments(transactions, customers, CURRENT_TIME)
    assert to_sorted_tuples(
        segments.select("segment_name", "customer_id", "last_update")
    ) == [
        ("Credit_Risk", "unscored", CURRENT_TIME),
        ("High_Value", "over the limit", CURRENT_TIME),
        ("Inactive", "just inactive", CURRENT_TIME),
        ("Loyal", "just loyal", CURRENT_TIME),
        ("New_User", "just new", CURRENT_TIME),
    ]
    with_lower_threshold = assign_segments(
        transactions, customers, CURRENT_TIME, SegmentRules(high_value_total=9000)
    )
    assert with_lower_threshold.where("segment_name = 'High_Value'").count() == 2


def test_gold_fraud_flags_respect_rule_parameters(enriched):
    df = enriched(
        transaction("T1", amount=10000.0, timestamp=None),
        transaction("T2"),
        transaction(None),
    )
    assert flags.build_fraud_flags(df, CURRENT_TIME).isEmpty()

    strict_rules = FraudRules(
        9999,
        1,
        usual_location="Bex",
        watched_names=("Ada Sample",),
        suspicious_type="payment",
    )
    flags_df = flags.build_fraud_flags(df, CURRENT_TIME, strict_rules)
    counts = dict(to_sorted_tuples(flags_df.groupBy("flag_id").count()))
    assert counts == {"F1001": 1, "F1002": 1, "F1003": 3, "F1004": 3, "F1005": 3}
    assert ids(flags_df.where("flag_id = 'F1002'")) == ["T2"]


def test_lifetime_value_counts_transactions_with_null_amount(enriched):
    df = enriched(
        *[transaction(f"T{amount}", amount=amount) for amount in (10.0, 20.0, None)]
    )
    assert to_sorted_tuples(metrics.aggregate_by_customer(df)) == [
        ("C1", "Ada Sample", 30.0, 15.0, 3, 45.0)
    ]


def test_velocity_window_bounds_are_inclusive_on_any_day(current):
    rows = []
    for day in range(1, 21):
        rows += [
            transaction(f"{day}-{n}", f"C{day}", timestamp=f"{day:02}-03-2024 00:00")
            for n in range(5)
        ]
        rows.append(
            transaction(
                f"{day}-edge", f"C{day}", timestamp=f"{day + 1:02}-03-2024 00:00"
            )
        )
        rows.append(
            transaction(
                f"{day}-past", f"C{day}", timestamp=f"{day + 1:02}-03-2024 00:01"
            )
        )
    assert ids(fraud.detect_high_velocity(current(*rows))) == sorted(
        f"{day}-edge" for day in range(1, 21)
    )


@pytest.mark.parametrize(
    ("amounts", "flagged"),
    [
        ([8, 12, 8, 12, 10, 16.01], ["T5"]),
        ([8, 12, 8, 12, 10, 15.99], []),
        ([8, 12, 8, 12, 1000], []),
    ],
)
def test_outlier_requires_five_prior_amounts_and_three_stddevs(
    current, amounts, flagged
):
    df = current(
        *[
            transaction(f"T{n}", amount=float(amount))
            for n, amount in enumerate(amounts)
        ]
    )
    assert ids(fraud.detect_amount_outliers(df)) == flagged


def test_three_month_reactivation_lookback_clamps_to_month_end(current):
    timestamps = {"A": "28-02-2024 23:59", "B": "29-02-2024 00:00"}
    earlier = [
        transaction(f"{customer_id}1", customer_id, timestamp=ts)
        for customer_id, ts in timestamps.items()
    ]
    later = [
        transaction(f"{customer_id}2", customer_id, timestamp="31-05-2024 12:00")
        for customer_id in timestamps
    ]
    assert ids(fraud.detect_reactivations(current(*earlier, *later))) == ["A2"]

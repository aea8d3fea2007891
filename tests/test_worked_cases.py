"""Boundary tests for the report, quality and risk queries, with hand-computed results. All data is synthetic."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from ledgerlake.queries.catalogue import QUERIES
from tests.comparing import to_sorted_tuples
from tests.rows import (
    SCHEMAS,
    parse_datetime,
    make_branch,
    make_customer,
    transaction,
    write_extracts,
)


class Case(NamedTuple):
    extracts: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def make_transactions(*overrides: dict) -> dict[str, list[dict]]:
    """Build transactions T0, T1, ..., applying one dict of overrides to the defaults for each."""
    return {
        "raw_transactions": [
            transaction(f"T{i}", **fields) for i, fields in enumerate(overrides)
        ]
    }


def make_transactions_at(*timestamps: str) -> dict[str, list[dict]]:
    return make_transactions(*[{"timestamp": timestamp} for timestamp in timestamps])


def make_source_rows(source_name: str, *rows: tuple) -> dict[str, list[dict]]:
    return {
        source_name: [
            dict(zip(SCHEMAS[source_name].names, row, strict=True)) for row in rows
        ]
    }


def make_customer_versions(
    customer_id: str, column: str, *values: object
) -> list[dict]:
    """Build one customer version per value, dated the first of each month starting in January."""
    return [
        make_customer(
            customer_id, last_update=f"01-{month:02}-2024 00:00", **{column: value}
        )
        for month, value in enumerate(values, 1)
    ]


KNOWN_DIMENSIONS = {
    "raw_customers": [make_customer("C1"), make_customer("C2")],
    "raw_branches": [make_branch("B1")],
}
BRANCH_CSV_HEADER = "Name,branch_id,location,timezone"
BRANCH_FILE = make_source_rows(
    "landing_lines",
    *[
        (line_id, "raw_branches", "a.csv", line)
        for line_id, line in enumerate(
            [
                " ",
                BRANCH_CSV_HEADER,
                'a,"b,c",d,e',
                "a,b,c",
                "a,b,c",
                "a,b,c,d,",
                BRANCH_CSV_HEADER,
                "\t",
            ]
        )
    ],
)
# Wednesday loads: two normal, one duplicated, one normal and one low-volume, after which the feed stops.
WEEKLY_ROW_COUNTS = {"11-20": 10, "11-27": 10, "12-04": 20, "12-11": 10, "12-18": 6}
MARCH_RATES = [(1, 1.1), (1, 1.2), (4, 0.0), (6, 9.0)]
FRAUD_LABELS = [("T0", True), ("T1", True), ("T1", False), ("T2", True)]
CUSTOMER_UPDATES = [
    (1, "c3 ", None, "555-0199", parse_datetime("2024-03-01")),
    (2, "C4", None, "555-0199", parse_datetime("2024-01-09")),
]
FLAGGED_INPUTS = {
    **make_transactions(
        {"amount": 10_000.0},
        {"amount": 10_000.01},
        {"amount": 20_000.0, "customer": "C2", "branch": "B2"},
    ),
    "raw_customers": [make_customer("C1"), make_customer("C2", name="Bo Lark")],
    **make_source_rows("watchlist", (1, " BO LARK", None)),
}

CASES = {
    "landing_quarantine": Case(
        BRANCH_FILE,
        "line_id reason",
        [
            *enumerate(
                [
                    "too_few_fields",
                    "too_few_fields",
                    "too_many_fields",
                    "repeated_header",
                    "too_few_fields",
                ],
                3,
            )
        ],
    ),
    "landing_file_audit": Case(
        BRANCH_FILE,
        "header_status data_lines blank_lines repeated_lines",
        [("reordered", 6, 1, 1)],
    ),
    "transaction_validation": Case(
        make_transactions(
            {"timestamp": "02-03-2024 01:00", "amount": 0.0},
            {"timestamp": "02-03-2024 01:01"},
            {"customer": " ", "currency": "usd", "timestamp": "30-02-2024 10:00"},
        ),
        "transaction_id reasons",
        [
            ("T1", "future_timestamp"),
            ("T2", "missing_customer,bad_currency,bad_timestamp"),
        ],
    ),
    "unmatched_transactions": Case(
        KNOWN_DIMENSIONS | make_transactions({}, {"customer": "c1"}, {"branch": None}),
        "transaction_id customer_match branch_match",
        [("T1", "unknown", "ok"), ("T2", "ok", "missing")],
    ),
    "layer_reconciliation": Case(
        {
            "raw_transactions": [
                transaction("T1"),
                transaction("T1"),
                transaction("T2", "C9", amount=5.0),
            ],
            "raw_customers": make_customer_versions(
                "C1", "credit_score", 600, 610, 620
            ),
            "raw_branches": [make_branch()],
        },
        "bronze_rows duplicate_rows unmatched_rows extra_rows gold_rows silver_amount unmatched_amount gold_amount",
        [(3, 1, 1, 2, 3, 15.0, 5.0, 30.0)],
    ),
    "column_profile": Case(
        make_transactions(
            *[{"channel": channel} for channel in ("Web", "Web", "Wéb ", "", None)]
        ),
        "row_count null_count distinct_count padded_count max_length",
        [(5, 1, 3, 1, 4)],
        where="column_name = 'channel'",
    ),
    "load_lateness": Case(
        make_transactions_at(
            "02-03-2024 01:01",
            "02-03-2024 01:00",
            "29-02-2024 01:00",
            "29-02-2024 00:59",
            "",
        ),
        "row_count unreadable_rows future_rows late_rows median_delay p99_delay",
        [(5, 1, 1, 1, 2880, 2881)],
    ),
    "load_volume_check": Case(
        make_transactions(
            *[
                {"loaded": f"2024-{day} 01:00"}
                for day, row_count in WEEKLY_ROW_COUNTS.items()
                for _ in range(row_count)
            ]
        ),
        "load_date verdict",
        [
            *zip(
                [date.fromisoformat(f"2024-{day}") for day in WEEKLY_ROW_COUNTS],
                ["ok", "ok", "high", "ok", "low"],
            ),
            (date(2024, 12, 25), "missing"),
            (date(2025, 1, 1), "missing"),
        ],
        where="weekday(load_date) = 2",
    ),
    "transaction_id_conflicts": Case(
        {
            "raw_transactions": [
                *[
                    transaction(transaction_id, loaded=day)
                    for transaction_id in ("T1", "T2")
                    for day in ("2024-03-02", "2024-03-05")
                ],
                transaction("T1", channel="web", status=None, loaded="2024-03-03"),
            ]
        },
        "transaction_id versions deliveries differing_columns last_seen",
        [("T1", 2, 3, "channel,status", parse_datetime("2024-03-05"))],
    ),
    "customer_profile": Case(
        KNOWN_DIMENSIONS
        | make_transactions(
            {"amount": 10_000.01},
            {"channel": "ATM", "amount": None, "timestamp": "01-10-2024 00:00"},
        ),
        "customer_id transaction_count total_spent main_channel segments flag_types",
        [
            ("C1", 2, 10_000.01, "atm", "High_Value", "unusual_amount"),
            ("C2", 0, None, None, "", ""),
        ],
    ),
    "segment_overlap": Case(
        make_transactions(
            {"amount": 10_000.01}, {"customer": "C2", "amount": 10_000.0}
        ),
        "segment_a segment_b customers share_of_a total_amount",
        [
            ("High_Value", "High_Value", 1, 1.0, 10_000.01),
            ("High_Value", "Inactive", 1, 1.0, 10_000.01),
            ("Inactive", "High_Value", 1, 0.5, 10_000.01),
            ("Inactive", "Inactive", 2, 1.0, 20_000.01),
        ],
    ),
    "customer_rfm_scores": Case(
        make_transactions(
            {"timestamp": "31-12-2024 23:59"},
            {"amount": None},
            {"customer": "C2"},
            {"customer": "C3", "amount": 9.0},
        ),
        "customer_id_trans recency_days recency_score frequency_score monetary_score",
        [("C1", 1, 4, 4, 2), ("C2", 306, 1, 1, 2), ("C3", 306, 1, 1, 1)],
    ),
    "join_cohort_retention": Case(
        {
            "raw_customers": [
                make_customer("C1", join_date="31-01-2024"),
                make_customer("C2", join_date="01-01-2024"),
            ]
        }
        | make_transactions_at(
            "31-12-2023 23:59",
            "01-01-2024 00:00",
            "01-02-2024 00:00",
            "29-02-2024 23:59",
        ),
        "months_since_join cohort_size active_customers retention total_amount",
        [(0, 2, 1, 0.5, 10.0), (1, 2, 1, 0.5, 20.0)],
    ),
    "credit_band_migration": Case(
        {
            "raw_customers": make_customer_versions(
                "C1", "credit_score", 599, None, 600, 699, 700
            )
        },
        "from_band to_band moves mean_change share_of_from",
        [
            ("fair", "fair", 1, 99.0, 0.5),
            ("fair", "good", 1, 1.0, 0.5),
            ("poor", "fair", 1, 1.0, 1.0),
        ],
    ),
    "credit_bands_by_state": Case(
        {
            "raw_customers": [
                make_customer(
                    f"C{score}",
                    address=f"1 A St, Bex, {state} 01970",
                    credit_score=score,
                )
                for state, score in (("AV", 299), ("av", 300), ("AV", None))
            ]
        },
        "state customers very_poor poor unscored average_score",
        [("AV", 3, 1, 1, 1, 299.5)],
    ),
    "customer_spend_usd": Case(
        make_source_rows(
            "fx_rates",
            *[("EUR", date(2024, 3, day), rate) for day, rate in MARCH_RATES],
        )
        | make_transactions(
            {"currency": " eur", "timestamp": "05-03-2024 23:59"},
            {"currency": "EUR", "timestamp": "29-02-2024 23:59"},
            {"currency": "EUR", "timestamp": None},
            {"timestamp": None},
        ),
        "converted_count unconverted_count total_usd",
        [(2, 2, 22.0)],
    ),
    "customer_running_balance": Case(
        make_source_rows(
            "opening_balances",
            (1, "C1", "USD", 7.0),
            (2, " c1", "usd", 100.0),
            (3, "C1", "USD", None),
        )
        | make_transactions(
            {"transaction_type": "deposit", "amount": 50.0, "timestamp": "some day"},
            {"amount": 30.0},
            {"transaction_type": "refund", "amount": -5.0},
            {"transaction_type": None},
            {"status": "failed"},
            {"currency": "EUR"},
        ),
        "transaction_id direction balance",
        [
            ("T0", "credit", 125),
            ("T1", "debit", 70),
            ("T2", "credit", 75),
            ("T3", "unknown", 75),
            ("T5", "debit", -10),
        ],
    ),
    "revenue_cube": Case(
        make_transactions(
            {}, {"channel": None}, {"customer": None, "channel": None, "amount": None}
        ),
        "rollup_level channel transaction_count customer_count revenue",
        [(5, "web", 1, 1, 10.0), (5, None, 2, 1, 10.0), (7, None, 3, 1, 20.0)],
        where="rollup_level IN (5, 7)",
    ),
    "branch_top_customers": Case(
        {
            "raw_customers": [make_customer(f"C{n}") for n in range(11)],
            "raw_branches": [make_branch()],
        }
        | make_transactions(*[{"customer": f"C{n}"} for n in (*range(11), 9, 99)]),
        "spend_rank customer_id transaction_share",
        [(1, "C9", 2 / 12), (4, "C10", 1 / 12), (10, "C7", 1 / 12)],
        where="spend_rank IN (1, 4, 10, 11)",
    ),
    "branch_daily_trend": Case(
        make_transactions(
            {"timestamp": "23-02-2024 23:59", "amount": 7.0},
            {"timestamp": "24-02-2024 00:00", "amount": 14.0},
            {"timestamp": "01-03-2024 00:00", "amount": 28.0},
        ),
        "transaction_date average_7_days month_to_date week_before",
        [
            (date(2024, 2, 23), 1, 7, 0),
            (date(2024, 2, 24), 3, 21, 0),
            (date(2024, 3, 1), 6, 28, 7),
        ],
    ),
    "branch_local_hours": Case(
        {"raw_branches": [make_branch(timezone="Europe/Berlin")]}
        | make_transactions_at(
            *[f"31-03-2024 {time}" for time in ("00:59", "01:00", "22:00", "24:00")]
        ),
        "local_weekday local_hour",
        [(1, 0), (7, 1), (7, 3), (None, None)],
    ),
    "transaction_risk_scores": Case(
        FLAGGED_INPUTS,
        "transaction_id flag_ids risk_score",
        [("T1", "F1001", 0.75), ("T2", "F1001,F1004", 1 - 0.25 * 0.05)],
    ),
    "branch_flag_rates": Case(
        FLAGGED_INPUTS,
        "branch_id_trans flag_rate flagged_amount rate_rank",
        [("B1", 0.5, 10_000.01, 2), ("B2", 1.0, 20_000.0, 1)],
    ),
    "flag_rule_precision": Case(
        FLAGGED_INPUTS
        | make_source_rows(
            "fraud_reviews",
            *[
                (i, *label, parse_datetime("2024-04-01"))
                for i, label in enumerate(FRAUD_LABELS)
            ],
        ),
        "flag_id reviewed_flags missed_frauds precision_rate recall_rate",
        [("F1001", 2, 1, 0.5, 0.5), ("F1002", 0, 2, None, 0.0)],
        where="flag_id <= 'F1002'",
    ),
    "flag_after_contact_change": Case(
        {
            "raw_customers": [
                *make_customer_versions(
                    "C1", "email", "old@a.example", None, "new@a.example"
                ),
                *make_customer_versions(
                    "C2", "email", "old@a.example", " OLD@a.example", "n/a"
                ),
                *make_customer_versions("C3", "phone", "555-0100"),
                *make_customer_versions("C4", "phone", "555-0100", None, "555 0100"),
            ]
        }
        | make_source_rows("contact_updates", *CUSTOMER_UPDATES)
        | make_transactions(
            *[
                {
                    "transaction_type": "transfer",
                    "timestamp": f"08-03-2024 00:0{minute}",
                }
                for minute in (0, 1)
            ],
            *[
                {"transaction_type": "withdrawal", "customer": customer_id}
                for customer_id in ("C2", "C3", "C4")
            ],
            {},
        ),
        "transaction_id changed",
        [("T0", "email"), ("T3", "phone")],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a result future per selected case. Queries run concurrently because overhead dominates on tiny inputs."""

    def run_query(name: str, data_dir: str) -> list[tuple]:
        return to_sorted_tuples(
            QUERIES[name](spark, data_dir)
            .where(CASES[name].where)
            .select(CASES[name].columns.split())
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    data_dirs = {
        name: write_extracts(tmp_path_factory.mktemp(name), **CASES[name].extracts)
        for name in query_names
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, data_dir)
            for name, data_dir in data_dirs.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(answers, name):
    def with_float_tolerance(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    assert answers[name].result() == list(
        map(with_float_tolerance, CASES[name].expected)
    )

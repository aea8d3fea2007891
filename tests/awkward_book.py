"""A small dataset dominated by edge cases. All values are synthetic and deliberately dirty.

Values are sampled from short lists to produce ties, duplicates and boundary values. Keys are skewed: one customer
has a third of the transactions, another a third of the customer versions, and a third of the customers share an email.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from ledgerlake.feeds import BRANCHES, CUSTOMERS, TRANSACTIONS, Feed
from tests.rows import parse_datetime, make_branch, make_customer, transaction

# Includes load times equal to the queries' as-of times, and loads exactly and just over seven days apart.
LOAD_TIMES = [
    "2023-11-30 12:00",
    "2024-02-29 23:59:59.999",
    "2024-03-31 02:00",
    "2024-04-01 06:00",
    "2024-06-24 06:00",
    "2024-07-01 06:00",
    "2024-07-01 06:00:00.000001",
    "2024-09-30 12:00",
    "2024-12-01 06:00",
    "2024-12-25 01:00",
    "2025-01-01 01:00",
]
DELAY_MINUTES = [
    -1,
    0,
    0,
    1,
    5,
    6,
    30,
    31,
    60,
    61,
    121,
    355,
    385,
    1440,
    1441,
    2880,
    2881,
    10080,
    10081,
    132480,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "31-02-2024 10:00",
    "5-3-2024 09:05",
    "01-03-2024 24:00",
    "01-03-2024 10:00:00",
    " 01-03-2024 10:00",
    "01-03-24 10:00",
    "01-01-1970 00:00",
    "31-12-1969 23:45",
    "10-10-1582 12:00",
    "31-12-9999 23:59",
]
AMOUNTS = [
    None,
    0.0,
    -20.0,
    50.0,
    50.0,
    50.0,
    0.01,
    2500.0,
    5000.0,
    9999.99,
    10000.0,
    10000.01,
]
NAMES = [
    None,
    "",
    "  ",
    "Watchlisted Name 1",
    "watchlisted name 2",
    " Zoë  Quill ",
    "ZOË QUILL",
    "Zoë Quill",
    "Zoe Qiull",
    "Al",
    "A",
    'Bo "Bee" Lark, Jr',
    "𝒜da Finch",
    "Long" + "er" * 200,
]
ADDRESSES = [
    None,
    "",
    ",,",
    "PO Box 9",
    "1 A St, Bex",
    "1 A St, Bex, AV 01970",
    "1 A St,Bex,AV 01970",
    "1 A St, Apt 2,Bex , av  01970-1234",
    "1 A St, Bøx,  ÅV 99999999999 x",
    "1 A St, , AV 1.5",
]
JOIN_DATES = [
    None,
    "31-02-2024",
    "1-1-2024",
    "30-11-2024",
    "01-12-2024",
    "02-01-2020",
    "03-01-2020",
    "01-03-2024",
    "01-01-2030",
]
SCORES = [None, -(2**31), 0, 299, 300, 599, 600, 699, 700, 799, 800, 2**31 - 1]


def extracts(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    customers = _generate_customers(rng)
    branches = _generate_branches()
    finite_rows = [row for row in transactions if row["customer_id_trans"] != "C59"]
    return {
        "raw_transactions": transactions,
        "raw_customers": customers,
        "raw_branches": branches,
        "landing_lines": _generate_landing_lines(
            rng,
            {"customers": customers, "transactions": finite_rows, "branches": branches},
        ),
        "fraud_reviews": [
            {
                "review_id": i,
                "transaction_id": rng.choice(
                    [None, "T-unknown", *[f"T{rng.randrange(300)}"] * 8]
                ),
                "is_fraud": rng.choice([None, True, False, False]),
                "reviewed_at": parse_datetime(rng.choice(LOAD_TIMES[:2])),
            }
            for i in range(400)
        ],
        "watchlist": [
            {
                "entry_id": i,
                "listed_name": name,
                "list_name": rng.choice([None, "internal"]),
            }
            for i, name in enumerate(
                [
                    None,
                    " ",
                    "zoë quill",
                    " ZOË QUILL",
                    "Ada Finch",
                    "X",
                    "Link 0",
                    "Link 16",
                    "Long" + "er" * 199,
                ]
            )
        ],
        "fx_rates": [
            {
                "currency": currency,
                "rate_date": day,
                "usd_rate": rng.choice([None, 0.0, -1.0, 1.1, 1.2, 1.3]),
            }
            for currency in ("EUR", " eur", "JPY", "USD")
            for day in (
                date(2024, 2, 29),
                date(2024, 3, 31),
                date(2024, 7, 1),
                date(2024, 11, 30),
            )
        ],
        "opening_balances": [
            {
                "balance_id": i,
                "customer_id": rng.choice(
                    [None, " c1", *[f"C{rng.randrange(30)}"] * 4]
                ),
                "currency": rng.choice([None, "USD", "usd ", "EUR"]),
                "opening_balance": rng.choice(AMOUNTS),
            }
            for i in range(120)
        ],
        "contact_updates": [
            {
                "update_id": i,
                "customer_id": rng.choice(
                    [None, " c1", *[f"C{rng.randrange(30)}"] * 4]
                ),
                "email": rng.choice(
                    [
                        None,
                        "",
                        "n/a",
                        "HUB@bank.example",
                        f"{rng.randrange(9)}@a.example",
                    ]
                ),
                "phone": rng.choice(
                    [None, "000-000-0000", f"1555010-20{rng.randrange(9)}-7"]
                ),
                "updated_at": rng.choice([None, *map(parse_datetime, LOAD_TIMES)]),
            }
            for i in range(120)
        ],
    }


def _generate_transactions(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1200):
        load_time = rng.choice(LOAD_TIMES)
        event_time = f"{parse_datetime(load_time) - timedelta(minutes=rng.choice(DELAY_MINUTES)):%d-%m-%Y %H:%M}"
        rows.append(
            transaction(
                (
                    rng.choice([None, "", " "])
                    if rng.random() < 0.03
                    else f"T{rng.randrange(1400)}"
                ),
                rng.choice(
                    [
                        "C1",
                        "C1",
                        *[f"C{rng.randrange(58)}"] * 3,
                        rng.choice([None, "c1", "Unknown", ""]),
                    ]
                ),
                rng.choice(
                    [
                        None,
                        "B1",
                        "B1",
                        "B1",
                        "B2",
                        "B3",
                        "B4",
                        "B5",
                        "B6",
                        "b1",
                        "Unknown",
                    ]
                ),
                load_time,
                channel=rng.choice(
                    [None, "ATM", "atm", "ATM ", "Web", "MÓVIL", "Móvil", "pos"]
                ),
                transaction_type=rng.choice(
                    [
                        None,
                        "payment",
                        "transfer",
                        "transfer",
                        "suspicious",
                        "Suspicious",
                    ]
                ),
                amount=rng.choice([*AMOUNTS, round(rng.lognormvariate(6, 3), 2)]),
                currency=rng.choice(
                    [None, "USD", "USD", "USD", "usd", " EUR", "EUR", "JPY", "XXX"]
                ),
                timestamp=(
                    rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.1 else event_time
                ),
                status=rng.choice(
                    [
                        None,
                        "completed",
                        "completed",
                        "failed",
                        "pending",
                        "pending",
                        "PENDING",
                    ]
                ),
            )
        )
    for row in rng.sample(rows, 400):
        load_idx = [parse_datetime(ts) for ts in LOAD_TIMES].index(
            row["extract_time_utc"]
        )
        reloaded_row = {
            **row,
            "extract_time_utc": parse_datetime(
                rng.choice(LOAD_TIMES[load_idx : load_idx + 3])
            ),
        }
        changes = [
            {},
            {},
            {"status": "completed"},
            {"status": "failed"},
            {"channel": None},
            {"amount": 7.0},
        ]
        rows.append({**reloaded_row, **rng.choice(changes)})
    rows += [transaction(f"R{i}", timestamp="01-03-2024 12:00") for i in range(40)]
    rows += [transaction("T-copied")] * 100
    rows += [transaction("T-zero", amount=zero) for zero in (0.0, -0.0)]
    rows += [
        transaction("T-nan", "C59", amount=float("nan")),
        transaction("T-inf", "C59", amount=float("inf")),
    ]
    rng.shuffle(rows)
    return rows


def _generate_customers(rng: random.Random) -> list[dict]:
    update_times = [
        None,
        "2024-01-01 00:00",
        "29-02-2024 23:59",
        "01-04-2024 06:00",
        "30-06-2024 06:00",
        "01-12-2024 05:30",
    ]
    rows = [
        make_customer(
            rng.choice([None, "C1", *[f"C{rng.randrange(50)}"] * 20]),
            rng.choice(LOAD_TIMES),
            name=rng.choice(NAMES),
            email=rng.choice(
                [
                    None,
                    "n/a",
                    " Hub@Bank.example",
                    "hub@bank.example",
                    f"{rng.randrange(9)}@a.example",
                ]
            ),
            phone=rng.choice(
                [
                    None,
                    "none",
                    "000-000-0000",
                    "123456",
                    f"+1 (555) 010-20{rng.randrange(9)} x7",
                ]
            ),
            address=rng.choice(ADDRESSES),
            credit_score=rng.choice(SCORES),
            join_date=rng.choice(JOIN_DATES),
            last_update=rng.choice(update_times),
        )
        for _ in range(110)
    ]
    for row in rng.sample(rows, 40):
        rows.append(
            {
                **row,
                **rng.choice(
                    [
                        {},
                        {"last_update": rng.choice(update_times)},
                        {"credit_score": 650},
                    ]
                ),
            }
        )
    for day in range(1, 29):
        for month in (3, 6, 12):
            overrides = {
                "credit_score": rng.choice([None, 650, 650, 720]),
                "phone": rng.choice(["55-1", "551", "55"]),
            }
            rows.append(
                make_customer(
                    "C2",
                    rng.choice(LOAD_TIMES),
                    last_update=f"{day:02}-{month:02}-2024 01:00",
                    **overrides,
                )
            )
    linked_customers = [
        make_customer(
            f"L{99 - n}",
            name=f"Link {n}",
            email=f"{n // 2}@chain.example",
            phone=f"555-123-{(n + 1) // 2}",
        )
        for n in range(30)
    ]
    return rows + linked_customers


def _generate_branches() -> list[dict]:
    first_load = LOAD_TIMES[0]
    later_load = LOAD_TIMES[5]
    return [
        *[make_branch("B1", first_load, timezone="Europe/Berlin")] * 2,
        make_branch("B2", first_load, location="Bex", timezone="Australia/Adelaide"),
        make_branch(
            "B2",
            later_load,
            name="Renamed",
            location="Cray",
            timezone="America/New_York",
        ),
        make_branch(
            "B3", first_load, name=None, location="Bex", timezone="America/Nowhere"
        ),
        make_branch("B3", first_load, name="Quay", location="Bex", timezone="+05:30"),
        make_branch("B4", later_load, name="", location=None, timezone=None),
        make_branch("B5", first_load, location="Bex", timezone="europe/berlin"),
        make_branch(None, first_load),
    ]


def _format_csv_line(feed: Feed, row: dict) -> str:
    fields = [
        "" if row[column] is None else str(row[column]) for column in feed.columns
    ]
    return ",".join(
        '"' + field.replace('"', '\\"') + '"' if {",", '"'} & set(field) else field
        for field in fields
    )


def _generate_landing_lines(
    rng: random.Random, records: dict[str, list[dict]]
) -> list[dict]:
    files = {("elsewhere", "20240101_notes.csv"): ["a,b", "1,2"]}
    for feed in (CUSTOMERS, TRANSACTIONS, BRANCHES):
        header = ",".join(feed.columns)
        headers_by_date = {
            datetime(2023, 12, 31): header,
            datetime(2024, 6, 30): header.upper().replace(",", " , "),
            datetime(2024, 7, 1): ",".join(reversed(feed.columns)),
            datetime(2024, 12, 31): header + ",extra",
        }
        for day, file_header in headers_by_date.items():
            lines = [
                _format_csv_line(feed, row)
                for row in rng.choices(
                    records[feed.name], k=len(records[feed.name]) // 3
                )
            ]
            fields = ["a"] * len(feed.columns)
            numeric_edge_cases = [
                "N/A",
                "$45.00",
                '"1,204.50"',
                "12d",
                "7.5",
                "99999999999",
                '"12"',
                '""',
                "-3",
            ]
            lines += [
                ",".join(fields[:5] + [value] + fields[6:])
                for value in numeric_edge_cases
            ]
            lines += [
                "",
                "  ",
                "\t",
                " \t\x0b",
                file_header,
                "cut,off",
                "#note",
                "," * (len(fields) - 1),
                "," * len(fields),
            ]
            rng.shuffle(lines)
            files[feed.folder, f"{day:%Y%m%d}_{feed.name} [a].csv"] = [
                "",
                " ",
                file_header,
                *lines,
            ]
        files[feed.folder, "20240201_header_only.csv"] = [header]
        files[feed.folder, "20240301_tab_for_header.csv"] = [" ", "\t", header]
        files[feed.folder, "20240801_blank.csv"] = ["", "  "]
    # Line IDs are interleaved across files, have gaps and start below zero.
    lines = [
        {
            "line_id": line_idx * 5000 + file_idx - 7000,
            "folder": folder,
            "file_name": name,
            "line_text": text,
        }
        for file_idx, ((folder, name), file_lines) in enumerate(files.items())
        for line_idx, text in enumerate(file_lines)
    ]
    rng.shuffle(lines)
    return lines

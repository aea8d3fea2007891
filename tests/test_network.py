"""Risk spread and identity matching. All people here are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from ledgerlake.queries import network
from ledgerlake.queries.statements import load_statement
from tests.comparing import connect_duckdb, to_sorted_tuples
from tests.rows import make_customer, write_extracts


@pytest.mark.parametrize("book", ["medium", "awkward"])
def test_risk_propagation_matches_reference_implementation(
    spark, books, data_root, book
):
    data_dir = books.get(book, str(data_root / "sf0.01"))
    connection = connect_duckdb(data_dir)
    base_risk = dict(connection.sql(f"""
            SELECT customer_id, customer_id IN (
                SELECT customer_id_trans FROM ({load_statement("current_transactions")})
                JOIN ({load_statement("verdicts")}) USING (transaction_id) WHERE is_fraud) IS TRUE
            FROM ({load_statement("current_customers")})""").fetchall())
    contacts = defaultdict(list)
    holders = defaultdict(list)
    for holder, contact in connection.sql(load_statement("contacts")).fetchall():
        contacts[holder].append(contact)
        holders[contact].append(holder)
    risk = {holder: float(has_fraud) for holder, has_fraud in base_risk.items()}
    for _ in range(10):
        contact_risk = {
            contact: fmean(risk[holder] for holder in ids)
            for contact, ids in holders.items()
        }
        risk |= {
            holder: 0.15 * base_risk[holder] + 0.85 * fmean(map(contact_risk.get, keys))
            for holder, keys in contacts.items()
        }

    actual = to_sorted_tuples(network.fraud_risk_spread(spark, data_dir))
    assert len(actual) == len(base_risk) and any(0 < row[2] < 1 for row in actual)
    assert {row[0]: row[1] for row in actual} == base_risk
    assert {row[0]: row[2] for row in actual} == pytest.approx(risk, abs=1e-12)


@pytest.fixture(scope="module")
def people(spark, tmp_path_factory) -> dict:
    address = "1 Mill Lane, Bex, AV 01970"
    new_address = "9 Quay St, Cray, AV 02000"
    rows = [
        make_customer(
            "A1",
            name="Marla Quinton",
            address=address,
            phone="555-010-2000",
            join_date="01-01-2019",
        ),
        make_customer(
            "A2", name="Marla Qiunton", address=address.upper().replace(", ", ",")
        ),
        make_customer(
            "A2",
            name="Marla Qiunton",
            address=new_address,
            last_update="01-02-2024 00:00",
        ),
        make_customer(
            "A3",
            name=" Marla Quinton ",
            address=new_address,
            phone="none",
            last_update="01-03-2024 00:00",
        ),
        make_customer(
            "spouse", name="Derek Quinton", address=address, phone="555-010-2000"
        ),
        make_customer(
            "namesake", name="Marla Quinton", address="4 Elm Way, Dunn, AV 03000"
        ),
        make_customer("B1", name="Osric Fennimore", email="osric@bank.example"),
        make_customer("B2", name="Osric Fenimore", email=" OSRIC@bank.example"),
        *[
            make_customer(
                f"P{n}",
                name="Tansy Holloway",
                email="n/a",
                phone="0000000",
                address="PO Box 1",
            )
            for n in (1, 2)
        ],
        *[
            make_customer(f"S{n}", name=name, email="li@a.example")
            for n, name in enumerate(["Bo Li", "Jo Li", None, None])
        ],
        make_customer(
            "maria",
            name="Maria Quinton",
            address="7 Oak Rd, Bex",
            email="maria@a.example",
            phone="555-010-1",
        ),
        make_customer(
            "mario",
            name="Mario Quinton",
            address="7 Oak Rd, Bex",
            email="mario@a.example",
            phone="555-010-2",
        ),
        *[
            make_customer(
                f"{key}{n}",
                name=name,
                address=f"{key} Ash Rd, Bex",
                email=f"{key}@a.example",
                phone=phone,
            )
            for key, phone, names in (
                ("D", "555-010-3", ["Ann Lee", "Ann Lea"]),
                ("E", "555-010-4", ["Osric Fennimore", "Osrik Fenimore"]),
                (
                    "F",
                    "555-010-5",
                    ["a" + "long" * 50_000 + "z", "b" + "long" * 50_000],
                ),
                ("couple", "555-010-6", ["Ann Lee", "Tom Lee"]),
            )
            for n, name in enumerate(names, 1)
        ],
    ]
    merged = network.same_person_matching(
        spark, write_extracts(tmp_path_factory.mktemp("people"), raw_customers=rows)
    )
    return {row.customer_id: row for row in merged.collect()}


def test_records_are_matched_across_typos_and_address_changes(people):
    assert {
        key: row.person_id for key, row in people.items() if row.record_count > 1
    } == {
        **dict.fromkeys(["A1", "A2", "A3"], "A1"),
        **{f"{key}{n}": f"{key}1" for key in "BDEF" for n in (1, 2)},
    }


@pytest.mark.parametrize(
    "customer_id",
    ["spouse", "namesake", "mario", "couple2", "P1", "P2", "S0", "S1", "S2", "S3"],
)
def test_households_namesakes_placeholders_and_short_names_are_not_merged(
    people, customer_id
):
    assert (people[customer_id].person_id, people[customer_id].record_count) == (
        customer_id,
        1,
    )


def test_merged_record_has_latest_valid_values(people):
    merged = people["A2"]
    assert (merged.name, merged.phone, merged.address[:9], merged.join_date.year) == (
        "Marla Quinton",
        "5550102000",
        "9 Quay St",
        2019,
    )


def test_matching_meets_min_precision_and_recall_on_injected_duplicates(
    spark, tmp_path
):
    rng = random.Random(4)
    rows = []
    true_pairs = set()

    def random_word() -> str:
        return "".join(
            rng.choice("bdklmnrst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    def add_typo(name: str) -> str:
        pos = rng.randrange(len(name) - 1)
        first = name[pos]
        second = name[pos + 1]
        noise = rng.choice("xyz")
        return (
            name[:pos]
            + rng.choice(
                [second, noise + second, first + noise + second, second + first]
            )
            + name[pos + 2 :]
        )

    def random_contacts() -> dict:
        phone = str(rng.getrandbits(40))
        return {
            "email": f"{random_word()}@{random_word()}.example",
            "phone": phone,
            "address": f"{random_word()}, {random_word()}",
        }

    for household in range(600):
        surname, home_contacts = random_word(), random_contacts()
        for member in range(rng.randint(1, 4)):
            key = f"{household}-{member}"
            shared = {
                name: home_contacts[name]
                for name in ["address", "phone", "email"][: rng.choice([1, 1, 2, 2, 3])]
            }
            rows.append(
                make_customer(
                    key, name=f"{random_word()} {surname}", **random_contacts() | shared
                )
            )
            if rng.random() < 0.3:
                name, changed_field = rows[-1]["name"], rng.choice(list(home_contacts))
                for _ in range(rng.choices([0, 1, 2], [4, 5, 1])[0]):
                    name = add_typo(name)
                overrides = rng.choice(
                    [
                        {},
                        {changed_field: None},
                        {changed_field: random_contacts()[changed_field]},
                    ]
                )
                rows.append(
                    {
                        **rows[-1],
                        "customer_id": f"{key} again",
                        "name": name,
                        **overrides,
                    }
                )
                true_pairs.add((key, f"{key} again"))

    ids_by_person = defaultdict(list)
    for row in network.same_person_matching(
        spark, write_extracts(tmp_path, raw_customers=rows)
    ).collect():
        ids_by_person[row.person_id].append(row.customer_id)
    matches = {
        pair for ids in ids_by_person.values() for pair in combinations(sorted(ids), 2)
    }
    precision = len(matches & true_pairs) / len(matches)
    recall = len(matches & true_pairs) / len(true_pairs)
    print(f"precision {precision:.3f}, recall {recall:.3f} of {len(true_pairs)} pairs")
    assert precision >= 0.98 and recall >= 0.9

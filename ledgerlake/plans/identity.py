"""Entity resolution: link customer records with different ids that belong to the same person.

Two ids match if any of their ingested versions have the same name and the same email, phone or home address.
The contact field distinguishes people with the same name, and the name distinguishes members of a household.

Fuzzy name tolerance grows with the *evidence* score: the number of matching contact fields minus the number
that are populated in both records but conflict. Each point allows one edit, up to two in total, and edits may
cover at most 10% of the name length per point. Matches are transitive, so links survive an address change.

Blocking avoids an all-pairs comparison. Records with the same name and contact field link to their smallest id,
and different names are compared only if they share a blocking key and a segment one third of the name long.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    replace,
    when,
)

from ledgerlake.functions.contacts import valid_email_or_null, valid_phone_or_null
from ledgerlake.functions.text import normalize_and_collapse_spaces, trim_to_null
from ledgerlake.functions.values import all_not_null
from ledgerlake.operators.cleaning import normalize_phone
from ledgerlake.operators.fuzzy import join_on_shared_segment, with_typo_count
from ledgerlake.operators.graphs import connected_components
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.folders import materialize, materialized

CHARS_PER_EDIT = 10

_MAX_EDIT_DISTANCE = 2
_MATCH_FIELDS = ("email", "phone", "address")
# Every non-empty subset of the match fields, keyed by a bitmask with one bit per field.
_MATCH_FIELDS_BY_MASK = {
    sum(1 << _MATCH_FIELDS.index(field) for field in fields): fields
    for size in range(1, len(_MATCH_FIELDS) + 1)
    for fields in combinations(_MATCH_FIELDS, size)
}


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Return `(customer_id, person)` for each id that matches another, where `person` is the cluster label."""
    with materialized(_build_blocking_keys(raw_customers)) as blocking_keys:
        single_field_keys = blocking_keys.where("bit_count(agreeing) = 1")
        min_ids = single_field_keys.groupBy("details", "name").agg(
            F.min("customer_id").alias("b")
        )
        exact_match_edges = lookup_join(
            single_field_keys, min_ids, ["details", "name"]
        ).selectExpr("customer_id AS a", "b")
        components = connected_components(
            exact_match_edges.union(_match_similar_names(blocking_keys))
        )
    return components.selectExpr("node AS customer_id", "component AS person")


def merge_customer_records(customers: DataFrame, identities: DataFrame) -> DataFrame:
    """Return each current customer with the golden record for their resolved identity.

    `person_id` is the person's smallest id and `join_date` their earliest. Other attributes take the most
    recently updated valid value, so a missing value in a newer record doesn't overwrite an older one.
    """
    cleaned_columns = {
        "name": trim_to_null("name"),
        "email": valid_email_or_null(),
        "phone": valid_phone_or_null(),
        "address": trim_to_null("address"),
        "credit_score": col("credit_score"),
    }
    records = materialize(
        customers.join(identities, "customer_id", "left").withColumns(
            {**cleaned_columns, "person": coalesce("person", "customer_id")}
        )
    )
    recency_key = "struct(last_update, extract_time_utc, customer_id)"
    golden_records = records.groupBy("person").agg(
        F.min("customer_id").alias("person_id"),
        count("*").alias("record_count"),
        *[
            expr(
                f"max_by({name}, {recency_key}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            )
            for name in cleaned_columns
        ],
        F.min("join_date").alias("join_date"),
    )
    return lookup_join(
        records.select("customer_id", "person"), golden_records, ["person"]
    ).drop("person")


def _build_blocking_keys(raw_customers: DataFrame) -> DataFrame:
    """Return one row per record and subset of match fields (bitmask `agreeing`) whose values another id shares.

    `details` is a hash of those values, and `given` is a bitmask of the record's non-null match fields.
    """
    cleaned_columns = dict(
        zip(
            _MATCH_FIELDS,
            (valid_email_or_null(), valid_phone_or_null(), _normalize_home_address()),
        )
    )
    non_null_mask = " + ".join(
        f"IF({field} IS NULL, 0, {1 << bit})" for bit, field in enumerate(_MATCH_FIELDS)
    )
    key_structs = ", ".join(
        f"struct({mask} AS agreeing, unhex(md5(to_json(struct({', '.join(fields)})))) AS details)"
        for mask, fields in _MATCH_FIELDS_BY_MASK.items()
    )
    blocking_keys = (
        normalize_phone(raw_customers)
        .withColumns({"name": normalize_and_collapse_spaces("name"), **cleaned_columns})
        .select("customer_id", "name", *_MATCH_FIELDS)
        .where(all_not_null("customer_id", "name"))
        .distinct()
        .selectExpr(
            "customer_id",
            "name",
            f"{non_null_mask} AS given",
            f"inline(array({key_structs}))",
        )
        .where("given & agreeing = agreeing")
    )
    shared_keys = (
        blocking_keys.groupBy("details")
        .agg(expr("min(customer_id) < max(customer_id) AS shared"))
        .where("shared")
    )
    return lookup_join(
        blocking_keys, shared_keys.select("details"), ["details"], "left_semi"
    )


def _match_similar_names(blocking_keys: DataFrame) -> DataFrame:
    """Return edges `(a, b)` between records whose names are within the edit distance their evidence score allows.

    For each subset of matching fields, all other fields populated in both records count as conflicts. If one of
    those actually matches, the pair is also compared under the larger subset.
    """
    name_variants = blocking_keys.groupBy("details", "agreeing", "given", "name").agg(
        F.min("customer_id").alias("a")
    )
    other_variants = name_variants.selectExpr(
        "details", "given AS other_given", "name AS other_name", "a AS b"
    )
    # Adding the other record's non-null mask to the join key prunes the many low-evidence pairs that share one field.
    probes = (
        name_variants.withColumn(
            "other_given", explode(lit(list(_MATCH_FIELDS_BY_MASK)))
        )
        .withColumn(
            "evidence", expr("2 * bit_count(agreeing) - bit_count(given & other_given)")
        )
        .where("other_given & agreeing = agreeing AND evidence > 0")
    )
    candidate_pairs = join_on_shared_segment(
        probes,
        "name",
        other_variants,
        "other_name",
        _MAX_EDIT_DISTANCE,
        ["details", "other_given"],
    )
    max_name_length = "greatest(length(name), length(other_name))"
    return (
        with_typo_count(candidate_pairs.where("a < b"), "name", "other_name")
        .groupBy("a", "b")
        .agg(
            expr(
                f"bool_or(slips <= evidence AND slips * {CHARS_PER_EDIT} <= evidence * {max_name_length}) AS excused"
            )
        )
        .where("excused")
        .select("a", "b")
    )


def _normalize_home_address() -> Column:
    """Lowercase the address and remove spaces. Return null if it lacks a street and city, e.g. a bare PO box."""
    return when(
        col("address").rlike(r"\w[^,]*+,[^,\w]*+\w"),
        replace(lower("address"), lit(" ")),
    )

"""Graph analysis of customers who share an email address or phone number.

Customers are never self-joined, since one contact may be shared by millions. Instead the shared contacts
are the nodes of the graph, and a customer whose email and phone are both shared is an edge between them.
This graph is far smaller than the customer table, and most households have no edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, avg, count, explode, expr

from ledgerlake.feeds import CUSTOMER_FK
from ledgerlake.functions.contacts import valid_email_or_null, valid_phone_or_null
from ledgerlake.functions.values import all_not_null
from ledgerlake.operators.graphs import connected_components, find_nearest_sources
from ledgerlake.operators.joins import lookup_join
from ledgerlake.plans.risk import verdicts
from ledgerlake.plans.screening import find_watchlisted_customers
from ledgerlake.sources.folders import materialize


def find_shared_contacts(customers: DataFrame) -> DataFrame:
    """Return each linked customer's shared contacts as `a` and `b`, which are equal if only one is shared."""
    customer_contacts = customers.select(
        "customer_id",
        explode(array(valid_email_or_null(), valid_phone_or_null())).alias("contact"),
    )
    shared_contacts = (
        customer_contacts.where(all_not_null("contact"))
        .groupBy("contact")
        .count()
        .where("count > 1")
        .select("contact")
    )
    return materialize(
        lookup_join(customer_contacts, shared_contacts, ["contact"], "left_semi")
        .groupBy("customer_id")
        .agg(F.min("contact").alias("a"), F.max("contact").alias("b"))
    )


def find_linked_groups(customers: DataFrame) -> DataFrame:
    """Return the id and size of each customer's connected component in the shared-contact graph."""
    edges = find_shared_contacts(customers)
    members = materialize(
        lookup_join(
            edges.withColumnRenamed("a", "node"),
            connected_components(edges),
            ["node"],
            "left",
        ).selectExpr("customer_id", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("smallest"), count("*").alias("size")
    )
    return customers.join(
        lookup_join(members, groups, ["component"]), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(smallest, customer_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def compute_watchlist_exposure(customers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the nearest watchlisted customer and the hop count for each customer connected to one."""
    edges = find_shared_contacts(customers)
    customer_nodes = edges.selectExpr("customer_id", "explode(array(a, b)) AS node")
    watchlisted = find_watchlisted_customers(customers, watchlist).selectExpr(
        "customer_id", "0L AS hops", "customer_id AS source"
    )
    nearest_sources = find_nearest_sources(
        edges, customer_nodes.join(watchlisted, "customer_id")
    )
    return (
        lookup_join(customer_nodes, nearest_sources, ["node"])
        .selectExpr("customer_id", "distance + 1 AS hops", "source")
        .unionByName(watchlisted)
        .groupBy("customer_id")
        .agg(expr("min(struct(hops, source)) AS nearest"))
        .selectExpr(
            "customer_id",
            "int(nearest.hops) AS hops",
            "nearest.source AS nearest_listed_id",
        )
    )


def with_confirmed_fraud(
    customers: DataFrame, transactions: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add `has_fraud`: whether investigators confirmed fraud on any of the customer's transactions."""
    fraud_transactions = transactions.join(
        verdicts(reviews).where("is_fraud"), "transaction_id", "left_semi"
    )
    fraud_customers = fraud_transactions.selectExpr(
        f"{CUSTOMER_FK} AS customer_id", "true AS has_fraud"
    ).distinct()
    return customers.join(fraud_customers, "customer_id", "left").fillna(
        {"has_fraud": False}
    )


def propagate_risk(
    customers: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate `has_fraud` across shared contacts to produce a `risk` score from 0 to 1.

    Each iteration assigns every contact the mean risk of its customers. A customer's risk then becomes
    `damping` times the mean over their contacts, plus `1 - damping` times their own fraud label (0 or 1).
    This leaves customers without shared contacts unchanged, so they are excluded from the iterations.
    """
    contacts = array_compact(array(valid_email_or_null(), valid_phone_or_null()))
    all_customers = materialize(
        customers.select("customer_id", "has_fraud", "email", "phone")
    )
    customer_contacts = materialize(
        all_customers.join(
            find_shared_contacts(all_customers), "customer_id", "left_semi"
        )
        .select("customer_id", expr("double(has_fraud) AS base"), contacts.alias("own"))
        .withColumn("contact", explode("own"))
    )
    damped_risk_sql = f"(1 - {damping}D) * base + {damping}D * value"

    # Each customer-contact row contributes its share of the customer's updated risk directly to that
    # customer's one or two contacts, so each iteration needs only one aggregation.
    contact_risks = customer_contacts.groupBy("contact").agg(avg("base").alias("value"))
    for _ in range(iterations - 1):
        contact_risks = (
            lookup_join(customer_contacts, contact_risks, ["contact"])
            .selectExpr(
                "explode(own) AS contact",
                f"{damped_risk_sql} AS risk",
                "1D / size(own) AS share",
            )
            .groupBy("contact")
            .agg(expr("sum(risk * share) / sum(share) AS value"))
        )
    customer_risks = (
        lookup_join(customer_contacts, contact_risks, ["contact"])
        .groupBy("customer_id")
        .agg(expr(f"avg({damped_risk_sql}) AS risk"))
    )
    return all_customers.join(customer_risks, "customer_id", "left").selectExpr(
        "customer_id", "has_fraud", "coalesce(risk, double(has_fraud)) AS risk"
    )

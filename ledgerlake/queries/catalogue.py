"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.queries import (
    cleaning,
    estimates,
    fraud,
    ingest,
    marts,
    network,
    quality,
    reports,
    streams,
    versions,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    ingest,
    cleaning,
    marts,
    versions,
    quality,
    reports,
    fraud,
    streams,
    network,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: member
    for topic in TOPICS
    for name, member in vars(topic).items()
    if isfunction(member)
    and member.__module__ == topic.__name__
    and not name.startswith("_")
}

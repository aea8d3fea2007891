"""Line-level validation of landed CSV files, to catch malformed data that a permissive load would hide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    sort_array,
    when,
)
from pyspark.sql.types import StringType

from ledgerlake.feeds import FEEDS, Feed
from ledgerlake.functions.text import is_blank
from ledgerlake.functions.values import safe_cast
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.landing import (
    FILE_KEY,
    fields,
    extract_file_headers,
    parse_header_names,
    parse_records,
)

# A field in double quotes, inside which a backslash escapes the next character.
_QUOTED_FIELD = r'(?<![^,])"(?:[^"\\]++|\\.)*+"'


def _lookup_by_feed(get_value: Callable[[Feed], Column]) -> Column:
    """Return `get_value(feed)` for the feed matching each line's folder, or null for an unknown folder."""
    return coalesce(
        *[when(col("folder") == feed.folder, get_value(feed)) for feed in FEEDS]
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines of the three feeds with their first rejection `reason`, or null if valid."""

    def get_rejection_reason(feed: Feed) -> Column:
        reason = (
            when(expr("line_text = header_text"), "repeated_header")
            .when(col("field_count") < len(feed.columns), "too_few_fields")
            .when(col("field_count") > len(feed.columns), "too_many_fields")
        )
        for field in feed.schema:
            if field.dataType != StringType():
                raw_value = fields(feed)[field.name]
                reason = reason.when(
                    safe_cast(raw_value, field.dataType).isNull()
                    & raw_value.isNotNull(),
                    "bad_number",
                )
        return reason

    feed_lines = lines.where(
        col("folder").isin([feed.folder for feed in FEEDS]) & ~is_blank("line_text")
    )
    delimiter_count = regexp_count(
        regexp_replace("line_text", _QUOTED_FIELD, ""), lit(",")
    )
    return (
        lookup_join(feed_lines, extract_file_headers(feed_lines), FILE_KEY)
        .where("line_id > header_id")
        .withColumn("field_count", delimiter_count + 1)
        .select(
            "line_id",
            *FILE_KEY,
            _lookup_by_feed(get_rejection_reason).alias("reason"),
            "line_text",
        )
    )


def parse_valid_records(validated_lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the valid lines of one feed into its schema columns."""
    valid_lines = validated_lines.where(
        (col("folder") == feed.folder) & isnull("reason")
    )
    return parse_records(valid_lines, feed)


def audit_files(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the feed schema and count its data, blank and duplicate lines."""
    line_counts = lines.groupBy(
        *FILE_KEY, when(~is_blank("line_text"), col("line_text")).alias("text")
    ).agg(count("*").alias("copies"), F.min("line_id").alias("first_id"))
    file_stats = line_counts.groupBy(FILE_KEY).agg(
        expr(
            "min_by(struct(text, copies), first_id) FILTER (WHERE text IS NOT NULL) AS header"
        ),
        expr("sum(IF(text IS NULL, copies, 0)) AS blank_lines"),
        expr("greatest(sum(IF(text IS NULL, 0, copies)) - 1, 0) AS data_lines"),
        count("text").alias("texts"),
    )
    header_columns = parse_header_names("header.text")
    expected_columns = _lookup_by_feed(lambda feed: lit(feed.columns))
    status = (
        when(isnull("header"), "missing")
        .when(header_columns == expected_columns, "ok")
        .when(sort_array(header_columns) == sort_array(expected_columns), "reordered")
        .when(
            F.slice(header_columns, 1, array_size(expected_columns))
            == expected_columns,
            "extended",
        )
        .otherwise("other")
    )
    # The header text counts as a distinct data line only if it appears more than once.
    duplicate_count = expr(
        "data_lines - texts + IF(header.copies = 1, 1, 0) AS repeated_lines"
    )
    return file_stats.select(
        *FILE_KEY,
        status.alias("header_status"),
        "data_lines",
        "blank_lines",
        duplicate_count,
    )

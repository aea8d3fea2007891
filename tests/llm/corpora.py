"""Small corpora. All their texts are made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlake.llm.queries import read_table

Row = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "rank",
    "start",
    "size",
    "length",
    "offset",
    "score",
    "label",
    "digest",
    "file",
    "position",
    "matches",
    "bucket",
    "component",
    "destination",
    "kept",
    "shard",
    "slot",
    "training",
    "_slice",
    "_metadata",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tas u vo shi é"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


# Nulls in both columns, empty and blank texts, unusual characters, very long texts, ties and a duplicate row.
EDGE_CASE_ROWS: list[Row] = [
    (-5, None),
    (1001, ""),
    (1002, " \t\r\n\x0b\x0c "),
    (
        1003,
        "Ünïcode  ÉTÉ été nbsp   漢字 🧪\x00nul ▁mark <s> <|endoftext|> it's 12,5.\n\n  End. ",
    ),
    (1004, "1234 + 56 = 1290"),
    (1005, generate_text(1005, 60_000)),
    (1006, "a" * 30_000),
    (1007, generate_text(1007, 40)),
    (1007, generate_text(1007, 40)),
    (1008, generate_text(1007, 40)),
    (None, generate_text(1009, 30)),
    (2**62, "Word"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text` and a dummy column for each name in `CONFLICTING_COLUMN_NAMES`."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], "int64")
    texts = pa.array([row[1] for row in rows], "string")
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts})
    ).repartition(num_partitions)
    return docs_df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMN_NAMES}
    )


def join_query_to_source(
    table: str,
    query: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    data_dir: Path,
) -> DataFrame:
    """Run a query and join its result to one of its source tables on `doc_id`."""
    return query(spark, str(data_dir)).join(
        read_table(spark, str(data_dir), table), "doc_id"
    )


def to_sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)

"""Predefined corpus queries. Each takes a session and a directory with `documents`, `labels` and `benchmark`.

The DuckDB statements are reference queries for the output columns that can be specified exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, size, when

from ledgerlake.llm.decontamination import with_benchmark_matches
from ledgerlake.llm.exact_duplicates import find_exact_duplicates
from ledgerlake.llm.fragments import resolve_vocabulary_path
from ledgerlake.llm.language_id import LanguageModels, fit_language_models
from ledgerlake.llm.language_model import score_documents
from ledgerlake.llm.near_duplicates import cluster_near_duplicates
from ledgerlake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from ledgerlake.llm.repeated_spans import remove_repeated_spans
from ledgerlake.llm.sharding import assign_shards
from ledgerlake.llm.token_counts import (
    max_prefix_length,
    token_count,
    with_prefix_counts,
)
from ledgerlake.llm.toxicity import fit_toxicity

PACKING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `num_folds` equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a model trained on 90% of the documents."""
    held_out = _in_fold(0, 10)
    scores = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in a training sequence, with a checksum of its token ids."""
    pieces = tokenize_and_split(docs, resolve_vocabulary_path(PACKING_VOCABULARY))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences laid out by `pack_documents`, including their token ids."""
    return assemble_sequences(
        pack_pieces(
            tokenize_and_split(docs, resolve_vocabulary_path(PACKING_VOCABULARY))
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as the packing heuristic can find."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes per shard while keeping identical texts together."""
    assignment = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return assignment.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining bytes."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    decisions = find_exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER by_precedence AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER by_precedence = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW by_precedence AS (PARTITION BY content ORDER BY characters DESC, doc_id NULLS LAST)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, 5)
    scored = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    ).with_scores(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the match count and highest similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
    )


def train_language_id(docs: DataFrame) -> LanguageModels:
    """Train language identification models on two thirds of the documents, using `lang` as the label."""
    return fit_language_models(docs.where(~_in_fold(1, 3)), col("lang"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_language_id(docs).with_languages(docs.select("doc_id", "text"))
    return predictions.select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the limit, and how many characters fit the limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    over_limit = token_count() > TOKEN_LIMIT
    chars_within_limit = when(
        over_limit, max_prefix_length(lit(TOKEN_LIMIT))
    ).otherwise(size("prefix_counts") - 1)
    return with_prefix_counts(
        docs, resolve_vocabulary_path(COUNTING_VOCABULARY)
    ).select(
        "doc_id",
        expr("CAST(coalesce(octet_length(text), 0) AS long) AS n_bytes"),
        token_count().alias("n_tokens"),
        over_limit.alias("over_limit"),
        chars_within_limit.cast("long").alias("chars_within_limit"),
    )

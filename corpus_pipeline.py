"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. All but the last filter documents without modifying them.
Run `corpus_pipeline.py DATA OUT` to write each filtering stage's output and the final sequences.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.exact_duplicates import drop_exact_duplicates
from ledgerlake.llm.near_duplicates import drop_near_duplicates
from ledgerlake.llm.queries import (
    train_language_id,
    pack_documents,
    read_table,
    build_training_sequences,
)
from ledgerlake.llm.runtime import (
    ScratchTables,
    shuffle_cleanup,
    materialize_to_scratch,
)
from ledgerlake.session import start_session
from ledgerlake.sources.folders import appearing_whole, list_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability is below 0.5."""
    return train_language_id(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchTables() as scratch:
        for stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize_to_scratch(final_stage(spark, docs, sf_dir))


def write_corpus(
    spark: SparkSession, sf_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Write each filtering stage's output and the token ID `sequences` to `out_dir`.

    Each result is committed atomically to a folder named after its stage and is never overwritten. A failed
    run therefore resumes after its last completed stage, and different input requires a new `out_dir`.

    Returns:
        The output DataFrames keyed by name, in stage order.
    """
    stages = [
        *STAGES[:-1],
        ("sequences", lambda spark, docs, sf_dir: build_training_sequences(docs)),
    ]
    completed_stages, tables, docs = (
        list_folder(spark, out_dir),
        {},
        read_table(spark, sf_dir, "documents"),
    )
    for name, stage in stages:
        if name not in completed_stages:
            stage_df = stage(spark, docs, sf_dir)
            with appearing_whole(
                spark, f"{out_dir}/{name}"
            ) as staging_dir, shuffle_cleanup(spark):
                stage_df.write.parquet(staging_dir, mode="append")
        docs = tables[name] = spark.read.parquet(f"{out_dir}/{name}")
    return tables


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out",
        help="the folder for the results; name it again to continue a run that failed",
    )
    args = parser.parse_args()
    for name, df in write_corpus(start_session("corpus"), args.data, args.out).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()

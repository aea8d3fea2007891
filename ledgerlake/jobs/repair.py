"""Roll back rows loaded from files with reordered columns, and reload them with columns mapped by header name."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from ledgerlake.feeds import FEEDS, LOAD_TIME, STREAMED_FEEDS, Feed
from ledgerlake.functions.times import as_utc
from ledgerlake.jobs import bronze, medallion, silver
from ledgerlake.operators.joins import lookup_join
from ledgerlake.rules import DEFAULT_SETTINGS, Settings
from ledgerlake.session import run_concurrently
from ledgerlake.sources import landing as landing_zone
from ledgerlake.sources.folders import appearing_whole, make_folder, materialized
from ledgerlake.sources.repairs import APPLIED, STAGED, RepairLog
from ledgerlake.sources.warehouse import Warehouse

_COPIES_PER_CHUNK = 10_000


def repair_misread_files(
    warehouse: Warehouse,
    landing: str,
    checkpoints: str,
    clock: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Correct the bronze rows loaded from files with reordered columns, then run all layers.

    Corrected rows keep their load timestamps. Source files are not modified, and each is repaired only once. If
    the job fails at any point, rerun it; until then, scheduled runs reject the partially repaired feed. Tables
    that other streams derive from bronze or silver must be rebuilt.
    """
    clock = as_utc(clock)
    silver.claim_transactions_writer(warehouse, checkpoints, silver.SCHEDULED_RUNS)
    bronze.create_tables(warehouse)
    # List files before loading the backlog to guarantee that every listed file is in bronze.
    listing_tasks = [
        partial(_resume_and_list_pending_files, warehouse, landing, checkpoints, feed)
        for feed in FEEDS
    ]
    pending_files = run_concurrently(warehouse.spark, *listing_tasks)
    bronze.load(warehouse, landing, checkpoints, clock, branch_mode="overwrite")
    repair_tasks = [
        partial(
            _repair_files,
            warehouse,
            landing,
            RepairLog(warehouse.spark, checkpoints, feed),
            files,
        )
        for feed, files in zip(FEEDS, pending_files)
        if not files.isEmpty()
    ]
    run_concurrently(warehouse.spark, *repair_tasks)
    medallion.run(warehouse, landing, checkpoints, clock, settings)


def _resume_and_list_pending_files(
    warehouse: Warehouse, landing: str, checkpoints: str, feed: Feed
) -> DataFrame:
    """Finish any interrupted repair, then list the feed's files that still need repair."""
    repairs = RepairLog(warehouse.spark, checkpoints, feed)
    _apply_staged_repairs(warehouse, repairs)
    files = landing_zone.find_reordered_files(warehouse.spark, landing, feed)
    if (repaired_files := repairs.files()) is not None:
        files = files.join(repaired_files, "file", "left_anti")
    return warehouse.spark.createDataFrame(files.toArrow())


def _repair_files(
    warehouse: Warehouse, landing: str, repairs: RepairLog, files: DataFrame
) -> None:
    feed, spark = repairs.feed, warehouse.spark
    with appearing_whole(
        spark, repairs.folder(STAGED, repairs.finished())
    ) as staging_dir:
        files.write.parquet(f"{staging_dir}/files")
        # Branches are fully reloaded on every run, so they only need the list of repaired files.
        if feed in STREAMED_FEEDS:
            parsed_df = landing_zone.read_by_position_and_name(
                spark, landing, feed, files
            )
            with materialized(
                parsed_df.groupBy("misread", "correct").count()
            ) as fixes_df:
                _apply_corrections(
                    bronze.table(warehouse, feed).read(), fixes_df, feed
                ).write.parquet(f"{staging_dir}/rows")
    _apply_staged_repairs(warehouse, repairs)


def _apply_staged_repairs(warehouse: Warehouse, repairs: RepairLog) -> None:
    feed, spark = repairs.feed, warehouse.spark
    for repair_id in range(repairs.count(APPLIED), repairs.count(STAGED)):
        if feed in STREAMED_FEEDS:
            staged_df = spark.read.schema(feed.bronze_schema).parquet(
                f"{repairs.folder(STAGED, repair_id)}/rows"
            )
            bronze.table(warehouse, feed).write(staged_df)
            silver.table(warehouse, feed).write(silver.clean(staged_df, feed).limit(0))
        make_folder(spark, repairs.folder(APPLIED, repair_id))


def _apply_corrections(
    bronze_df: DataFrame, fixes_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the bronze rows with `count` occurrences of each `misread` record replaced by the `correct` one.

    Bronze does not track source files. Each record's occurrences, ordered by load timestamp, are therefore matched
    to its fixes by overlapping cumulative count ranges. Any remaining occurrences came from other files and are kept.
    """
    bronze_df = bronze_df.select(struct(*feed.columns).alias("misread"), LOAD_TIME)
    affected_df = fixes_df.select("misread").distinct()
    occurrences_df = (
        lookup_join(bronze_df, affected_df, ["misread"], "left_semi")
        .groupBy("misread", LOAD_TIME)
        .count()
    )
    noop_fixes_df = affected_df.selectExpr(
        "misread", "misread AS correct", f"{1 << 60} AS count"
    )

    def add_cumulative_range(
        df: DataFrame, range_col: str, *order_cols: str
    ) -> DataFrame:
        end = F.sum("count").over(Window.partitionBy("misread").orderBy(*order_cols))
        return df.withColumn(
            range_col, struct((end - col("count")).alias("start"), end.alias("end"))
        ).drop("count")

    corrected_df = (
        add_cumulative_range(occurrences_df, "held", LOAD_TIME)
        .join(
            add_cumulative_range(
                fixes_df.unionByName(noop_fixes_df), "fix", "count", "correct"
            ),
            "misread",
        )
        .withColumn(
            "copies", expr("least(held.end, fix.end) - greatest(held.start, fix.start)")
        )
        .where("copies > 0")
        .withColumn(
            "copies", expr(f"explode(sequence(copies, 1, -{_COPIES_PER_CHUNK}))")
        )
        .repartition("correct", "copies")
        .withColumn(
            "copy", expr(f"explode(sequence(1, least(copies, {_COPIES_PER_CHUNK})))")
        )
    )
    unaffected_df = lookup_join(bronze_df, affected_df, ["misread"], "left_anti")
    return unaffected_df.select("misread.*", LOAD_TIME).unionByName(
        corrected_df.select("correct.*", LOAD_TIME)
    )

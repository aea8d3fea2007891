"""Test cluster scalability requirements: hot keys are split, scans are pruned, and scratch space is shared."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerlake.feeds import BRANCHES
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ordered import Timeline
from ledgerlake.queries import estimates, fraud, marts, reports
from ledgerlake.sources import folders
from ledgerlake.sources.landing import read_feed, restore_files
from tests.comparing import get_physical_plan
from tests.rows import table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def hot_key_rows(spark):
    return spark.range(0, 90_000, 1, 12).selectExpr(
        "id", "string(IF(id % 3 = 0, 0, id % 9000)) AS key"
    )


def get_largest_partition_share(df) -> float:
    partition_ids = df.select("*", spark_partition_id().alias("task")).toPandas().task
    return partition_ids.value_counts().max() / len(partition_ids)


def test_hot_key_is_split_even_when_joined_to_its_own_aggregate(
    configure, hot_key_rows
):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key_counts = hot_key_rows.groupBy("key").count()
    assert get_largest_partition_share(hot_key_rows.join(key_counts, "key")) > 0.33
    assert (
        get_largest_partition_share(lookup_join(hot_key_rows, key_counts, ["key"]))
        < 0.1
    )


def test_timeline_splits_hot_key_across_partitions(configure, hot_key_rows):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert (
        get_largest_partition_share(
            Timeline.of(hot_key_rows, ["key"], ["id"])
            .with_previous("id", "previous")
            .rows
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "query",
    [
        marts.customer_metrics,
        fraud.flag_watchlist_table,
        fraud.watchlist_near_matches,
        reports.customer_spend_usd,
    ],
)
def test_joins_respect_broadcast_threshold(spark, books, configure, query):
    configure(NO_BROADCAST_CONF)
    assert "BroadcastExchange" not in get_physical_plan(query(spark, books["typical"]))


def test_record_versions_are_partially_deduplicated_before_shuffle(spark, books):
    assert "row_number(), 1, Partial" in get_physical_plan(
        reports.branch_daily_trend(spark, books["typical"])
    )


def test_filters_and_projections_are_pushed_down_to_scan(spark, books, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    assert "EqualTo(transaction_type,suspicious)" in get_physical_plan(
        marts.flag_pattern_anomaly(spark, books["typical"])
    )
    pruned_schema = (
        "ReadSchema: struct<customer_id_trans:string,branch_id_trans:string>"
    )
    assert pruned_schema in get_physical_plan(
        estimates.approx_busiest_customers(spark, books["typical"])
    )


def test_long_file_is_restored_in_chunks_with_same_rows(spark, box):
    texts = [" "] * 12 + ["branch_id"] + [f"B{i}" for i in range(27)]
    line_ids = [3**power for power in range(40)]
    lines = table(
        spark,
        line_id=line_ids,
        folder=[BRANCHES.folder] * 40,
        file_name=["a.csv"] * 40,
        line_text=texts,
    )
    restore_files(lines, box.landing, [BRANCHES], lines_per_piece=10)
    restored = read_feed(spark, box.landing, BRANCHES)
    assert len(restored.inputFiles()) == 3
    assert sorted(row.branch_id for row in restored.collect()) == sorted(texts[13:])


def test_materialized_uses_shared_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))
    with folders.materialized(spark.range(3)) as df:
        assert df.count() == 3 and all(
            str(checkpoint_dir) in path for path in df.inputFiles()
        )
    assert set(checkpoint_dir.glob("*")) == paths_before

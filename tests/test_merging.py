"""Tests that merges write only the rows changed by a batch and that compaction preserves read results."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlake.cli import MAINTAINED_TABLES
from ledgerlake.feeds import LOAD_TIME
from ledgerlake.queries.book import BatchDataset
from ledgerlake.sources.merging import ChangeLog
from ledgerlake.sources.warehouse import Table
from ledgerlake.streaming.runner import await_termination
from tests.comparing import to_sorted_tuples
from tests.rows import table

MERGED_TABLES = (
    "current_transactions",
    "current_customers",
    "customer_history",
    "branch_daily_totals",
    "high_value_alerts",
    "customer_sessions",
)


@pytest.mark.parametrize("name", MERGED_TABLES)
def test_incremental_load_appends_few_rows_without_rewriting_files(
    spark, data_root, box, tmp_path, name
):
    job_class, feed = MAINTAINED_TABLES[name]
    job = job_class(box.warehouse, box.checkpoints)
    raw_df = BatchDataset(spark, str(data_root / "sf0.1")).raw(feed)
    is_latest_load = col(LOAD_TIME) == raw_df.select(F.max(LOAD_TIME)).scalar()

    def load_and_list_files(df) -> set[Path]:
        df.write.parquet(str(tmp_path), mode="append")
        await_termination(
            job.start(spark.readStream.schema(raw_df.schema).parquet(str(tmp_path)))
        )
        return set(Path(box.checkpoints).parent.rglob("*.parquet"))

    def count_rows(files: set[Path], table_dir: Path) -> int:
        return sum(
            pq.read_metadata(path).num_rows
            for path in files
            if table_dir in path.parents
        )

    files_before = load_and_list_files(raw_df.where(~is_latest_load))
    files_after = load_and_list_files(raw_df.where(is_latest_load))
    assert files_before < files_after
    for table_dir in {path.parents[1] for path in files_after - files_before}:
        assert count_rows(files_after - files_before, table_dir) < 0.1 * count_rows(
            files_before, table_dir
        ), table_dir.name


def test_compaction_preserves_rows_after_partial_failure(spark, box, monkeypatch):
    change_log = ChangeLog(box.warehouse.table("gold", "values"), ["key"])
    make_df = partial(table, spark)
    change_log.create(make_df(key=["a"], value=[0]).schema)
    change_log.upsert(
        0, make_df(key=["kept", "altered", "removed", None], value=[1, 2, 3, 4])
    )
    change_log.revise(
        1,
        change_log.before(1).where("key != 'kept'"),
        lambda _: make_df(key=["altered"], value=[5]),
    )
    change_log.upsert(2, make_df(key=[None, "late"], value=[6, 7]))
    change_log.upsert(3, make_df(key=["late"], value=[8]))
    expected = [("altered", 5), ("kept", 1), ("late", 8), (None, 6)]

    def failing_empty_partition(
        target_table, partition, original_empty_partition=Table.empty_partition
    ):
        original_empty_partition(target_table, partition)
        raise OSError("lost after emptying one partition")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "empty_partition", failing_empty_partition)
        change_log.compact()
    assert to_sorted_tuples(change_log.read()) == expected
    change_log.compact()
    assert (
        to_sorted_tuples(change_log.read())
        == to_sorted_tuples(change_log.view.read())
        == expected
        and change_log.table.read().count() == 5
    )
    assert ("late", 7) in to_sorted_tuples(change_log.latest(change_log.before(3)))

from __future__ import annotations

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)

VARIABLE_LENGTH_ROWS = [
    (n, generate_text(n % 370, 1 + n % 370 * 7919 % 97)) for n in range(400)
]


def minimize_max_shard_size(sizes, num_shards):
    """Return the minimum size of the largest shard, using dynamic programming over all split points."""
    prefix_sums = np.array([0, *itertools.accumulate(sizes)])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], total - prefix_sums[: n + 1]).min()
                for n, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


@pytest.mark.parametrize(
    ("rows", "shards", "resolution"),
    [
        (VARIABLE_LENGTH_ROWS, 7, 4),
        (VARIABLE_LENGTH_ROWS, 40, 1024),
        (
            VARIABLE_LENGTH_ROWS
            + [(1000 + n, VARIABLE_LENGTH_ROWS[200][1]) for n in range(200)],
            12,
            8,
        ),
        (EDGE_CASE_ROWS, 40, 2),
    ],
    ids=["refined", "at once", "hot group", "odd rows"],
)
def test_shards_are_contiguous_and_minimize_max_size(
    spark, configure, rows, shards, resolution
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assignments = assign_shards(
        make_documents_df(spark, rows), shards, resolution=resolution
    ).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_sorted_tuples(row[:3] for row in assignments) == to_sorted_tuples(
        (n, len(text) + 16, zlib.crc32(text)) for n, text in encoded
    )

    rows_by_checksum = defaultdict(list)
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in sorted(
        assignments, key=lambda row: (row.doc_id is not None, row.doc_id)
    ):
        rows_by_checksum[row.text_crc32].append(row)
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        len({row.shard for row in group}) == 1 for group in rows_by_checksum.values()
    )
    shard_ids = [group[0].shard for group in rows_by_checksum.values()]
    assert (
        shard_ids == sorted(shard_ids)
        and sorted(slots_by_shard) == list(range(len(slots_by_shard)))
        and len(slots_by_shard) <= shards
    )
    assert len(slots_by_shard) == shards or len(rows_by_checksum) < shards
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    group_sizes = [
        sum(row.size for row in group) for group in rows_by_checksum.values()
    ]
    assert max(shard_sizes.values()) == minimize_max_shard_size(group_sizes, shards)


def test_write_shards_preserves_all_documents(spark, tmp_path):
    docs = make_documents_df(spark, VARIABLE_LENGTH_ROWS)
    write_shards(docs, assign_shards(docs, 3), str(tmp_path / "shards"))
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text").collect()
    ) == to_sorted_tuples(VARIABLE_LENGTH_ROWS)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import parcels
from ledgerlake.llm.parcels import (
    MessageRouter,
    serialize_columns,
    messages_to_table,
    deserialize_columns,
)
from ledgerlake.llm.runtime import prepare_session


def test_column_serialization_round_trips():
    numeric_columns = [
        np.array([0, -1, 2**62]),
        np.array([0.5, -np.inf], np.float32),
        np.array([True]),
        np.zeros(0, np.int32),
    ]
    texts = [b"", b"\x00\n", "é".encode()]
    *decoded_columns, decoded_texts = deserialize_columns(
        serialize_columns(*numeric_columns, pa.array(texts))
    )
    assert [(col.dtype, col.tolist()) for col in decoded_columns] == [
        (col.dtype, col.tolist()) for col in numeric_columns
    ]
    assert decoded_texts.to_pylist() == texts


@pytest.mark.parametrize("fan_out", [3, 512])
def test_routes_all_message_kinds_to_their_destinations(spark, monkeypatch, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    router, messages = MessageRouter(20), []
    for sender, entries in enumerate(np.arange(700).reshape(7, -1)):
        for kind, values in (("even", entries[::2]), ("odd", entries[1::2])):
            messages += router.scatter(kind, values // 2 % 20, sender, values)
    received = router.forwarded(
        prepare_session(spark).createDataFrame(messages_to_table(messages))
    ).collect()
    actual = [
        (entry, row.kind, row.destination)
        for row in received
        for entry in deserialize_columns(row.payload)[0].tolist()
    ]
    assert sorted(actual) == [
        (entry, "odd" if entry % 2 else "even", entry // 2 % 20) for entry in range(700)
    ]

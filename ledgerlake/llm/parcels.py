"""Batched shuffle messages: rows whose payload holds a few compressed columns.

Some operators shuffle one entry per token or per few bytes of the corpus. With one row per entry, the shuffle
would be several times the size of the corpus. Instead, each task batches its entries for a `destination` into
one row, and the next stage groups by that column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlake.llm.arrays import (
    to_byte_buffer,
    binary_array,
    lengths_to_offsets,
    positions_by_value,
)

MESSAGE_SCHEMA = "kind string, destination long, sender long, payload binary"
FAN_OUT = 512

_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "destination": pa.int64(),
        "sender": pa.int64(),
        "payload": pa.binary(),
    }
)
_TEXTS = "texts"

Message = tuple[str, int, int, bytes]
# A NumPy array of numbers or an Arrow array of byte strings.
ColumnValues = np.ndarray | pa.Array


def serialize_columns(*columns: ColumnValues) -> bytes:
    """Serialise and compress columns. Values are split into byte planes so that unused bytes compress away."""
    fields, planes = [], []
    for column in columns:
        if is_binary := isinstance(column, pa.Array):
            content, offsets = to_byte_buffer(column)
        for array in (
            (content, np.diff(offsets))
            if is_binary
            else (np.ascontiguousarray(column),)
        ):
            fields.append(f"{array.dtype.str}{len(array)}")
            planes.append(array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes())
        fields += [_TEXTS] * is_binary
    return zstandard.compress(b"".join([" ".join(fields).encode(), b"\n", *planes]), 1)


def deserialize_columns(payload: bytes) -> list[ColumnValues]:
    content = zstandard.decompress(payload)
    offset, columns = content.index(b"\n") + 1, []
    for field in content[:offset].decode().split():
        if field == _TEXTS:
            columns[-2:] = [binary_array(columns[-2], lengths_to_offsets(columns[-1]))]
            continue
        array = np.zeros(int(field[3:]), field[:3])
        planes = np.frombuffer(content, np.uint8, array.nbytes, offset).reshape(
            array.itemsize, -1
        )
        for byte_index in np.flatnonzero(planes.max(axis=1, initial=0)).tolist():
            array.view(np.uint8)[byte_index :: array.itemsize] = planes[byte_index]
        columns.append(array)
        offset += array.nbytes
    return columns


def make_message(
    kind: str, destination: int, sender: int, *columns: ColumnValues
) -> Message:
    return kind, int(destination), int(sender), serialize_columns(*columns)


def messages_to_table(messages: Iterable[Message]) -> pa.Table:
    columns = list(zip(*messages))
    return (
        pa.table(dict(zip(_ARROW_SCHEMA.names, columns)), _ARROW_SCHEMA)
        if columns
        else _ARROW_SCHEMA.empty_table()
    )


def opened(messages: pa.Table, kind: str) -> Iterator[tuple[int, list[ColumnValues]]]:
    """Yield the sender and deserialised columns of each message of the given kind, ordered by sender."""
    matching_rows = np.flatnonzero(pc.equal(messages["kind"], kind).to_numpy())
    senders = messages["sender"].to_numpy()
    payloads = messages["payload"]
    for row in matching_rows[np.argsort(senders[matching_rows])]:
        yield int(senders[row]), deserialize_columns(payloads[row].as_py())


def concat_payloads(messages: pa.Table, kind: str) -> list[ColumnValues]:
    """Concatenate the columns of all messages of the given kind. Return an empty list if there are none."""
    return [
        (
            pa.concat_arrays(chunks)
            if isinstance(chunks[0], pa.Array)
            else np.concatenate(chunks)
        )
        for chunks in zip(*(columns for _, columns in opened(messages, kind)))
    ]


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.where(col("kind").isin(*kinds))


def emit_messages(
    df: DataFrame, producer: Callable[[int, pa.RecordBatch], Iterable[Message]]
) -> DataFrame:
    """Call `producer(partition_id, batch)` for each record batch and return the resulting messages."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from messages_to_table(
                producer(TaskContext.get().partitionId(), batch)
            ).to_batches()

    return df.mapInArrow(process_partition, MESSAGE_SCHEMA)


def process_messages(
    messages: DataFrame, handler: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group messages by destination and return the rows that `handler` produces for each group."""

    def process_group(group: pa.Table) -> pa.Table:
        return handler(group["destination"][0].as_py(), group)

    return messages.groupBy("destination").applyInArrow(process_group, schema)


def relay_messages(
    messages: DataFrame, handler: Callable[[int, pa.Table], Iterable[Message]]
) -> DataFrame:
    """Group messages by destination and return the new messages that `handler` emits for each group."""
    return process_messages(
        messages,
        lambda destination, group: messages_to_table(handler(destination, group)),
        MESSAGE_SCHEMA,
    )


class MessageRouter:
    """Routes entries from any task to any of `destinations` targets while keeping messages large.

    Addressing a million destinations directly would produce one message per entry. Instead, a task addresses at
    most `FAN_OUT` destination ranges, and each further shuffle merges a few senders' messages and splits the range.
    """

    def __init__(self, destinations: int) -> None:
        num_shuffles = max(1, math.ceil(math.log(destinations, FAN_OUT)))
        fan_out = math.ceil(destinations ** (1 / num_shuffles))
        self.destinations = destinations
        self._widths = [fan_out**power for power in reversed(range(num_shuffles))]

    def scatter(
        self, kind: str, destinations: np.ndarray, sender: int, *columns: ColumnValues
    ) -> Iterator[Message]:
        """Batch entries into messages by destination range. Pass them through `forwarded` to finish routing."""
        return _partition_by_range(self._widths[0], kind, sender, destinations, columns)

    def forwarded(self, messages: DataFrame) -> DataFrame:
        """Shuffle messages until each is addressed to a single destination.

        All entries from one sender to one destination follow the same route, regardless of kind. A retried task
        may split its entries across kinds differently, and a destination must not receive a mix of two attempts.
        """
        for width, next_width in zip(self._widths, self._widths[1:]):
            grouped = messages.withColumn("sender", col("sender") % width).groupBy(
                "destination", "sender"
            )
            messages = grouped.applyInArrow(
                _make_range_splitter(next_width), MESSAGE_SCHEMA
            )
        return messages


def _partition_by_range(
    width: int,
    kind: str,
    sender: int,
    destinations: np.ndarray,
    columns: Sequence[ColumnValues],
) -> Iterator[Message]:
    columns = columns if width == 1 else (destinations, *columns)
    for range_id, indices in positions_by_value(destinations // width):
        yield make_message(
            kind, range_id, sender, *(column.take(indices) for column in columns)
        )


def _make_range_splitter(width: int) -> Callable[[pa.Table], pa.Table]:
    def split_range(group: pa.Table) -> pa.Table:
        sender, messages = group["sender"][0].as_py(), []
        for kind in group["kind"].unique().to_pylist():
            destinations, *columns = concat_payloads(group, kind)
            messages += _partition_by_range(width, kind, sender, destinations, columns)
        return messages_to_table(messages)

    return split_range

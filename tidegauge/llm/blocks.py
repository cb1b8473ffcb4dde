"""Bulk shuffling of integer columns.

An operator that handles one value per word or byte of a corpus would spend most of its time and
disk on Spark's per-row overhead. Instead, each row is a *message* (or parcel) that batches all the
values sent from one text block to one key range, or vice versa. Messages are shuffled by grouping
on `target`. A larger corpus has more ranges and therefore smaller messages. A task serialises and
deserialises all its messages at once, so at worst they cost the same as one row per value.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.arrays import lengths_to_bounds, expand_ranges
from tidegauge.llm.memory import limit_arrow_batch_size, release_memory
from tidegauge.llm.words import iter_batch_slices

Message = tuple[int, int, bytes]
MESSAGE_SCHEMA = "target BIGINT, sender BIGINT, payload BINARY"

# Sender ID for a block's own content. It sorts before any message sent to the block.
LOCAL_SENDER = -2

BLOCK_BYTES = 1 << 22
KEYS_PER_RANGE = 1 << 20
MIN_RANGES = 64

# Parquet options that keep a table of large rows splittable across tasks.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(1 << 22),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_BLOCKS_PER_TASK = 1 << 12

# Each serialised column starts with an integer header: length * 16 + bytes per value.
_HEADER_BYTES = 8

_ARROW_MESSAGE_TYPE = pa.struct(
    {"target": pa.int64(), "sender": pa.int64(), "payload": pa.binary()}
)


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    """Split a column into little-endian byte planes, dropping all-zero high-order planes."""
    values = column.astype("<u8")
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return values.view(np.uint8).reshape(-1, 8).T[:width]


def pack(*columns: np.ndarray) -> bytes:
    """Serialise integer columns, which may differ in length. Payloads can be concatenated.

    The byte-plane layout lets sorted and small values compress well under Spark's shuffle codec.
    """
    parts = []
    for planes in map(_to_byte_planes, columns):
        width, length = planes.shape
        parts += (16 * length + width).to_bytes(
            _HEADER_BYTES, "little"
        ), planes.tobytes()
    return b"".join(parts)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialise a payload into signed 64-bit integer columns."""
    columns, offset = [], 0
    while offset < len(payload):
        length, width = divmod(
            int.from_bytes(payload[offset : offset + _HEADER_BYTES], "little"), 16
        )
        offset += _HEADER_BYTES
        values = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            values[:, plane] = np.frombuffer(payload, np.uint8, length, offset)
            offset += length
        columns.append(values.view("<i8").ravel())
    return columns


def serialize_segments(bounds: np.ndarray, *columns: np.ndarray) -> list[bytes]:
    """Serialise equal-length columns into one payload per segment."""
    lengths = np.diff(bounds)
    column_planes = list(map(_to_byte_planes, columns))
    byte_bounds = lengths_to_bounds(
        lengths * sum(map(len, column_planes)) + _HEADER_BYTES * len(columns)
    )
    data = np.empty(byte_bounds[-1], np.uint8)
    header_offsets = byte_bounds[:-1, None] + np.arange(_HEADER_BYTES)
    value_offsets = expand_ranges(byte_bounds[:-1], lengths)
    strides = np.repeat(lengths, lengths)
    for planes in column_planes:
        data[header_offsets] = (
            (16 * lengths + len(planes)).astype("<u8")[:, None].view(np.uint8)
        )
        header_offsets += _HEADER_BYTES + lengths[:, None] * len(planes)
        value_offsets += _HEADER_BYTES
        for plane in planes:
            data[value_offsets] = plane
            value_offsets += strides
    serialized = data.tobytes()
    return [serialized[start:end] for start, end in pairwise(byte_bounds.tolist())]


def deserialize_payloads(
    payloads: Sequence[bytes],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Invert `serialize_segments`, returning the concatenated columns and each payload's bounds."""
    data = np.frombuffer(b"".join(payloads), np.uint8)
    columns = []
    offsets = lengths_to_bounds(list(map(len, payloads)))[:-1]
    while offsets[0] < len(payloads[0]):
        headers = data[offsets[:, None] + np.arange(_HEADER_BYTES)].view("<i8").ravel()
        lengths, widths = np.divmod(headers, 16)
        value_offsets = expand_ranges(offsets + _HEADER_BYTES, lengths)
        strides = np.repeat(lengths, lengths)
        values = np.zeros((len(value_offsets), 8), np.uint8)
        for plane in range(widths.max()):
            values[:, plane] = data.take(value_offsets, mode="clip")
            if plane >= widths.min():
                values[:, plane] *= np.repeat(widths > plane, lengths)
            value_offsets += strides
        columns.append(values.view("<i8").ravel())
        offsets += _HEADER_BYTES + lengths * widths
    return columns, lengths_to_bounds(lengths)


def scatter(sender: int, targets: np.ndarray, *columns: np.ndarray) -> list[Message]:
    """Build one message per target. The rows must already be sorted by target."""
    run_starts = np.flatnonzero(np.diff(targets, prepend=-1))
    payloads = serialize_segments(np.append(run_starts, len(targets)), *columns)
    return [
        (target, sender, payload)
        for target, payload in zip(targets[run_starts].tolist(), payloads)
    ]


def with_local_state(
    block_id: int, requests: list[Message], *columns: np.ndarray
) -> pa.Table:
    """Return a block's requests plus a message that carries `columns` as local state.

    `process_requests` returns the state to the block unchanged, and it sorts before the responses.
    """
    state_target = random.Random(block_id).choice(requests)[0] if requests else block_id
    return parcel_table([(state_target, -1 - block_id, pack(*columns)), *requests])


def parcel_table(parcels: Iterable[Message]) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(list(parcels), _ARROW_MESSAGE_TYPE))


def map_messages(
    parcels: DataFrame,
    handler: Callable[[int, bytes], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply `handler(target, payload)` to each message without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for target, payload in zip(batch["target"], batch["payload"]):
                yield from handler(target.as_py(), payload.as_py()).to_batches()

    return parcels.select("target", "payload").mapInArrow(process_batches, schema)


def map_by_target(
    sources: Sequence[DataFrame],
    handler: Callable[[int, list[int], list[bytes]], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply `handler(target, senders, payloads)` to each target's messages, sorted by sender."""

    def process_group(group: pa.Table) -> pa.Table:
        senders = group["sender"].to_numpy()
        payloads = group["payload"].to_numpy()
        order = np.argsort(senders)
        return handler(
            group["target"][0].as_py(), senders[order].tolist(), list(payloads[order])
        )

    messages, *other_dfs = (
        source.select("target", "sender", "payload") for source in sources
    )
    for other_df in other_dfs:
        messages = messages.union(other_df)
    return messages.groupBy("target").applyInArrow(process_group, schema)


def process_requests(
    requests: DataFrame, handler: Callable[[int, list[bytes]], list[bytes]]
) -> DataFrame:
    """Call `handler` once per range on all its requests and route the responses to the senders."""

    def respond(target: int, senders: list[int], payloads: list[bytes]) -> pa.Table:
        num_states = sum(sender < 0 for sender in senders)
        states = [
            (-1 - sender, -1, state)
            for sender, state in zip(senders[:num_states], payloads)
        ]
        responses = zip(
            senders[num_states:],
            handler(target, payloads[num_states:]) if senders[num_states:] else [],
        )
        return parcel_table(
            [*states, *((sender, target, response) for sender, response in responses)]
        )

    return map_by_target([requests], respond)


def pack_text_blocks(df: DataFrame) -> DataFrame:
    """Pack rows with a binary `text` column into compressed blocks of whole rows.

    `size` is a block's uncompressed size in bytes. Block IDs follow row order, so write the result
    before using it to keep the IDs stable.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"], BLOCK_BYTES)
        )
        for index, chunk in enumerate(chunks):
            if index == _BLOCKS_PER_TASK:
                raise ValueError("a partition holds too much text: use more partitions")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write_batch(chunk)
            block = parcel_table(
                [(first_block_id + index, LOCAL_SENDER, sink.getvalue().to_pybytes())]
            )
            yield from block.append_column(
                "size", pa.array([chunk.nbytes])
            ).to_batches()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(to_blocks, f"{MESSAGE_SCHEMA}, size BIGINT")


def unpack_text_block(payload: bytes) -> pa.RecordBatch:
    """Deserialise the rows of a block created by `pack_text_blocks`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload, options=options).read_next_batch()


def total_size(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("size")).first()[0] or 0


def get_num_ranges(num_keys: float) -> int:
    """Return a power-of-two number of key ranges such that each range fits in one task."""
    return 1 << math.ceil(math.log2(max(MIN_RANGES, num_keys / KEYS_PER_RANGE)))

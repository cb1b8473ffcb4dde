"""Exact counts of 64-bit hashes over a whole corpus.

Each block pre-aggregates its counts before the shuffle. This limits skew: even a hash that occurs
in every document adds only one value per block to its range.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidegauge.llm.arrays import dense_ranks
from tidegauge.llm.blocks import (
    process_requests,
    unpack_text_block,
    serialize_segments,
    parcel_table,
    map_messages,
    scatter,
    deserialize_payloads,
)

# Maps a block's rows to its distinct hashes in ascending order and their counts.
HashCounter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

# Average bytes per word in ordinary prose, used to estimate the number of hashes.
BYTES_PER_WORD = 6


def hash_to_range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Assign each hash to one of `ranges` equal-width partitions of the 64-bit hash space."""
    return ((hashes >> 32) * np.uint64(ranges) >> 32).view(np.int64)


def count_hashes_per_block(
    blocks: DataFrame, hash_counter: HashCounter, ranges: int
) -> DataFrame:
    """Count each block's hashes and emit the counts as one message per hash range."""

    def scatter_counts(block_id: int, payload: bytes) -> pa.Table:
        hashes, counts = hash_counter(unpack_text_block(payload))
        return parcel_table(
            scatter(block_id, hash_to_range(hashes, ranges), hashes, counts)
        )

    return map_messages(blocks, scatter_counts)


def sum_counts_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, their total counts, and each input's index into them."""
    inverse_indices, first_indices = dense_ranks(hashes)
    return (
        hashes[first_indices],
        np.bincount(inverse_indices, counts).astype(np.int64),
        inverse_indices,
    )


def count_hashes_in_corpus(
    blocks: DataFrame, hash_counter: HashCounter, ranges: int
) -> DataFrame:
    """Return messages to each block with the corpus-wide counts of its hashes.

    Concatenating a block's messages in sender order gives the counts in ascending hash order.
    """

    def aggregate_counts(_: int, payloads: list[bytes]) -> list[bytes]:
        columns, bounds = deserialize_payloads(payloads)
        _, totals, inverse_indices = sum_counts_by_hash(*columns)
        return serialize_segments(bounds, totals[inverse_indices])

    return process_requests(
        count_hashes_per_block(blocks, hash_counter, ranges), aggregate_counts
    )

"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan is computed from a histogram of
piece lengths, which has at most `capacity` entries regardless of corpus size. Each piece is then
assigned a position based on its rank among the pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.arrays import lengths_to_bounds, expand_ranges
from tidegauge.llm.blocks import LARGE_ROW_PARQUET_OPTIONS
from tidegauge.llm.documents import (
    SLICE_BYTES,
    nest_input_columns,
    read_corpus_table,
    text_bytes,
    unnest_input_columns,
)
from tidegauge.llm.encoding import text_encoder
from tidegauge.llm.memory import limit_arrow_batch_size, release_memory
from tidegauge.llm.numbering import with_row_numbers
from tidegauge.llm.vocabularies import cache_per_worker, vocabulary_path
from tidegauge.llm.words import iter_batch_slices
from tidegauge.runtime import TempTables

SEQUENCE_CAPACITY = 2048

# Pieces may include token ids, which use a third less disk with zstd than with the default codec.
_PIECE_PARQUET_OPTIONS = LARGE_ROW_PARQUET_OPTIONS | {"compression": "zstd"}

_SLOT_COLUMNS = (
    "length",
    "first_row",
    "rows",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split only documents that exceed `capacity`.

    `tokenizer` is the path to a file for the tokenizers library. Returns `doc_id`, `piece`
    (0-based), `start` (token offset in the document), `length` and `ids` (little-endian uint32).
    A null or empty text produces one piece containing only `end_id`. Duplicate rows produce
    duplicate pieces, and a null `doc_id` is passed through. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    get_encoder = cache_per_worker(docs.sparkSession, text_encoder, tokenizer)

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = get_encoder()(batch["text"])
        terminated_ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = expand_ranges(0, piece_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        offsets = pa.py_buffer((4 * lengths_to_bounds(lengths)).astype(np.int32))
        buffers = [None, offsets, pa.py_buffer(terminated_ids)]
        pieces = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
        return pa.record_batch(pieces)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            yield from (
                split_batch(batch[row_slice])
                for row_slice in iter_batch_slices(batch["text"], SLICE_BYTES)
            )

    return docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).mapInArrow(
        split_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def find_best_bin_fill(available: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return the piece count per length that best fills one bin. Lengths must be sorted ascending.

    Solves subset sum with a bitset: bit `n` is set if the lengths seen so far can sum to `n`. Ties
    are broken in favor of longer pieces, which saves the short ones for filling later gaps.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    prefix_reachable = []
    for length, count in available.items():
        prefix_reachable.append(reachable)
        remaining = min(count, capacity // length)
        step = 1
        while remaining and reachable != capacity_mask:
            taken = min(step, remaining)
            reachable |= (reachable << taken * length) & capacity_mask
            remaining, step = remaining - taken, step * 2

    target_sum, combination = reachable.bit_length() - 1, {}
    for length, sums in zip(reversed(available), reversed(prefix_reachable)):
        if length <= target_sum:
            max_copies = min(available[length], target_sum // length)
            if copies := next(
                n
                for n in range(max_copies, -1, -1)
                if sums >> (target_sum - n * length) & 1
            ):
                combination[length] = copies
                target_sum -= copies * length
    return combination


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield each best-fill combination and how many bins the remaining pieces can fill with it."""
    available = dict(sorted(counts.items()))
    while available:
        combination = find_best_bin_fill(available, capacity)
        num_bins = min(
            available[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            available[length] -= num_bins * copies
            if not available[length]:
                del available[length]
        yield combination, num_bins


def _slots(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table from ranges of pieces, numbered by length, to ranges of sequences."""
    lengths = sorted(counts)
    next_row = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=0))
    )
    slots, sequence_id = [], 0
    for combination, num_bins in plan_bins(counts, capacity):
        offset = 0
        for length, copies in combination.items():
            slots.append(
                (
                    length,
                    next_row[length],
                    num_bins * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_row[length] += num_bins * copies
            offset += copies * length
        sequence_id += num_bins
    return pa.table(list(np.array(slots, np.int64).reshape(-1, 6).T), _SLOT_COLUMNS)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    Both are 0-based, have no gaps, and overwrite existing columns of the same name. Pieces of equal
    length are ordered by row hash, so the result doesn't depend on the partitioning. Duplicate rows
    each get their own position. Raises ValueError if a `length` is null or outside 1 to `capacity`.
    """
    spark = pieces.sparkSession
    with TempTables(spark, "pieces") as temp_tables:
        staged_df = nest_input_columns(
            pieces, length=F.col("length"), serial=F.monotonically_increasing_id()
        )
        staged_df = temp_tables.write(
            staged_df.withColumn("draw", F.xxhash64("row")), **_PIECE_PARQUET_OPTIONS
        )
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        counts = dict(staged_df.groupBy(valid_length).count().collect())
        if None in counts:
            raise ValueError(
                f"{counts[None]} pieces have no length between 1 and {capacity}"
            )
        numbered_df = with_row_numbers(
            staged_df, "length", "draw", "serial", **_PIECE_PARQUET_OPTIONS
        )

    rank = F.col("row_no") - F.col("first_row")
    slots_df = F.broadcast(spark.createDataFrame(_slots(counts, capacity)))
    assigned_df = numbered_df.join(slots_df, "length").filter(
        (rank >= 0) & (rank < F.col("rows"))
    )
    position_cols = {
        "sequence_id": F.expr("first_sequence + (row_no - first_row) div per_sequence"),
        "offset": F.col("first_offset")
        + rank % F.col("per_sequence") * F.col("length"),
    }
    return unnest_input_columns(assigned_df.withColumns(position_cols), *position_cols)


def build_sequences(packed: DataFrame, *detail_cols: str) -> DataFrame:
    """Return one row per sequence with its `ids` and the `doc_ids` and `offsets` of its pieces.

    If `detail_cols` are given, an extra `pieces` column holds them per piece, ordered by offset.
    """
    base_fields = {"offsets": F.col("offset"), "doc_ids": F.col("doc_id")}
    extra_fields = {"pieces": F.struct(*detail_cols)} if detail_cols else {}
    piece_struct = F.struct(
        *(column.alias(name) for name, column in (base_fields | extra_fields).items()),
        "ids",
    )
    sorted_pieces = F.sort_array(F.collect_list(piece_struct)).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    # Repartition first: partial aggregation would sort all ids again without shrinking the shuffle.
    sequences_df = (
        packed.repartition("sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    array_cols = (
        F.col("parts")[name].alias(name)
        for name in ("doc_ids", "offsets", *extra_fields)
    )
    return sequences_df.select("sequence_id", ids.alias("ids"), *array_cols)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the pieces of all documents into sequences of at most 2,048 tokens."""
    docs = read_corpus_table(spark, data_dir)
    pieces = tokenize_and_split(docs, vocabulary_path("word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))

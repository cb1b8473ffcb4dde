"""Exact substring deduplication with a suffix array (Lee et al., 2022).

A *window* is `min_bytes` consecutive bytes within one document. A byte is removed if it lies in a
window that also occurs earlier in the corpus. Equal windows are adjacent in the suffix array, so
comparing the prefixes of adjacent suffixes finds all duplicates.

Sorting costs microseconds per suffix, so two lossless filters run first. Consecutive windows are
grouped into *spans* that share an anchor (minimizer), the substring with the lowest hash. Equal
windows have equal anchors, so a span with a unique anchor has no duplicates and skips the sort.
Identical spans are also deduplicated: only the first is sorted and the rest are marked as
duplicates, so a passage with millions of copies cannot dominate the sort. Bytes are compared by
64-bit hash, but only between spans with the same anchor and between adjacent suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    dense_ranks,
    expand_ranges,
    lexicographic_argsort,
    merge_ranges,
    mix64,
    mark_run_starts,
)
from tidegauge.llm.blocks import (
    LARGE_ROW_PARQUET_OPTIONS,
    LOCAL_SENDER,
    MESSAGE_SCHEMA,
    Message,
    process_requests,
    unpack_text_block,
    pack,
    serialize_segments,
    parcel_table,
    map_messages,
    map_by_target,
    get_num_ranges,
    scatter,
    pack_text_blocks,
    total_size,
    deserialize_payloads,
    with_local_state,
)
from tidegauge.llm.counting import hash_to_range
from tidegauge.llm.difference_cover import Columns, map_suffix_array
from tidegauge.llm.documents import read_corpus_table, text_bytes
from tidegauge.llm.words import TextBuffer, as_text_buffer, uint64_view
from tidegauge.runtime import TempTables, materialise

MIN_BYTES = 100

# Anchor length as a fraction of the window. Longer anchors produce more spans and leave less text
# to sort. This does not affect the result.
ANCHOR_SHARE = 0.6

WINDOWS_PER_CHUNK = 1 << 15
SORTED_BLOCK_BYTES = 1 << 20

# A corpus position has the block number in its high bits and the block offset in this many low bits.
_OFFSET_BITS = 31
_POSITION_BITS = 24
# Message target for runs of equal windows that may continue into an adjacent range.
_BOUNDARY_TARGET = -1
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes using prefix doubling."""
    covered = min(length, 8)
    hashes = mix64(uint64_view(data)[: len(data) - covered + 1] << 8 * (8 - covered))
    while step := min(covered, length - covered):
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        covered = covered + step
    return hashes


def _minimizer_positions(hashes: np.ndarray, choices: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of `choices` hashes."""
    minima = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, choices - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & ((1 << _POSITION_BITS) - 1)).view(np.int64)


def _iter_anchored_spans(texts: TextBuffer, min_bytes: int) -> Iterator[np.ndarray]:
    """Yield each span's anchor hash, content hash, first window and window count, chunk by chunk."""
    anchor_bytes = int(ANCHOR_SHARE * min_bytes)
    tail_lengths = np.minimum(np.diff(texts.bounds), min_bytes - 1)
    is_window_start = np.ones(len(texts.data), bool)
    is_window_start[expand_ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = (
        False
    )
    for chunk_start in range(0, len(texts.data) - min_bytes + 1, WINDOWS_PER_CHUNK):
        chunk = texts.data[
            chunk_start : chunk_start + WINDOWS_PER_CHUNK + min_bytes - 1
        ]
        hashes = _substring_hashes(chunk, anchor_bytes)
        anchor_positions = _minimizer_positions(hashes, min_bytes - anchor_bytes + 1)
        anchor_positions[
            ~is_window_start[chunk_start : chunk_start + len(anchor_positions)]
        ] = -1
        starts = np.flatnonzero(mark_run_starts(anchor_positions))
        is_valid = anchor_positions[starts] >= 0
        starts, counts = (
            starts[is_valid],
            np.diff(starts, append=len(anchor_positions))[is_valid],
        )
        content_hashes = counts.astype(np.uint64)
        last_positions = starts + counts - 1 + min_bytes - anchor_bytes
        for step in range(0, 2 * min_bytes - anchor_bytes, anchor_bytes):
            content_hashes = mix64(
                content_hashes * GOLDEN_GAMMA
                + hashes[np.minimum(starts + step, last_positions)]
            )
        span_columns = (
            hashes[anchor_positions[starts]],
            content_hashes,
            chunk_start + starts,
            counts,
        )
        yield np.stack(span_columns, dtype=np.int64, casting="unsafe")


def _scatter_spans(block: int, payload: bytes, min_bytes: int, ranges: int) -> pa.Table:
    span_chunks = _iter_anchored_spans(
        as_text_buffer(unpack_text_block(payload)["text"]), min_bytes
    )
    spans = np.hstack([np.zeros((4, 0), np.int64), *span_chunks])
    _, first_indices = dense_ranks(*spans[:2])
    duplicates = np.delete(spans[2:], first_indices, axis=1)
    anchors, content_hashes, starts, counts = spans[:, first_indices]
    # Two spans suffice to detect a shared anchor. Key the rest by content hash to avoid hot keys.
    is_shared = np.zeros(len(first_indices), bool)
    is_shared[2:] = anchors[2:] == anchors[:-2]
    keys = np.where(is_shared, content_hashes, anchors).view(np.uint64)
    order = lexicographic_argsort(keys)
    request_columns = (
        column[order] for column in (keys, content_hashes, starts, counts, is_shared)
    )
    requests = scatter(block, hash_to_range(keys[order], ranges), *request_columns)
    return with_local_state(
        block, requests, *duplicates, np.ones(duplicates.shape[1], bool)
    )


def _classify_spans(_: int, payloads: list[bytes]) -> list[bytes]:
    """Return one reply per block, listing its duplicate spans and the spans that need sorting."""
    (keys, content_hashes, starts, counts, is_shared), bounds = deserialize_payloads(
        payloads
    )
    _, first_indices = dense_ranks(keys, content_hashes)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[first_indices] = False
    anchor_ids = np.cumsum(mark_run_starts(keys[first_indices]))
    is_shared[first_indices] |= np.bincount(anchor_ids)[anchor_ids] > 1
    flagged = np.flatnonzero(is_duplicate | is_shared)
    return serialize_segments(
        np.searchsorted(flagged, bounds),
        starts[flagged],
        counts[flagged],
        is_duplicate[flagged],
    )


def _extract_passages(
    block: int, _: list[int], payloads: list[bytes], min_bytes: int
) -> pa.Table:
    """Pack the text that needs sorting into blocks, with each passage's offset and corpus position."""
    data = as_text_buffer(unpack_text_block(payloads[0])["text"]).data
    (starts, counts, is_duplicate), _ = deserialize_payloads(payloads[1:])
    candidates = np.flatnonzero(is_duplicate == 0)
    candidates = candidates[np.argsort(starts[candidates])]
    group_ids = np.cumsum(counts[candidates] + min_bytes) // SORTED_BLOCK_BYTES
    passages, sizes, window_counts = [], [], []
    for group in np.split(candidates, np.flatnonzero(mark_run_starts(group_ids)))[1:]:
        lows, highs = merge_ranges(
            starts[group], starts[group] + counts[group] + min_bytes - 1
        )
        bounds = lengths_to_bounds(highs - lows)
        passage_ids = np.searchsorted(lows, starts[group], "right") - 1
        sort_mask = np.zeros(bounds[-1], bool)
        sort_mask[
            expand_ranges(
                bounds[passage_ids] + starts[group] - lows[passage_ids], counts[group]
            )
        ] = True
        corpus_positions = block << _OFFSET_BITS | lows
        payload = pack(
            data[expand_ranges(lows, highs - lows)], sort_mask, bounds, corpus_positions
        )
        passages.append((int(corpus_positions[0]), LOCAL_SENDER, payload))
        sizes.append(len(sort_mask))
        window_counts.append(counts[group].sum())
    table = parcel_table(passages).append_column("size", pa.array(sizes, pa.int64()))
    return table.append_column("wanted", pa.array(window_counts, pa.int64()))


def _describe_windows(columns: Columns, starts: np.ndarray, min_bytes: int) -> Columns:
    data, _, bounds, corpus_positions = columns[:4]
    shifts = np.repeat(corpus_positions - bounds[:-1], np.diff(bounds))
    return [
        starts + shifts[starts],
        _substring_hashes(data.astype(np.uint8), min_bytes)[starts],
    ]


def _find_duplicate_windows(
    positions: np.ndarray, prefixes: np.ndarray
) -> tuple[list[Message], Columns]:
    """Return messages marking duplicate windows, and the earliest window per run of equal prefixes."""
    run_starts = np.flatnonzero(mark_run_starts(prefixes))
    earliest = np.minimum.reduceat(positions, run_starts)
    duplicates = positions[
        positions != np.repeat(earliest, np.diff(run_starts, append=len(positions)))
    ]
    lows, highs = merge_ranges(duplicates, duplicates + 1)
    blocks, starts = np.divmod(lows, 1 << _OFFSET_BITS)
    messages = scatter(0, blocks, starts, highs - lows, np.ones(len(lows), bool))
    return messages, [earliest, prefixes[run_starts]]


def _compare_adjacent_windows(number: int, windows: Columns) -> pa.Table:
    messages, runs = _find_duplicate_windows(*windows)
    boundary_indices = np.unique([0, len(runs[0]) - 1])
    return parcel_table(
        [
            *messages,
            (
                _BOUNDARY_TARGET,
                number,
                pack(*(column[boundary_indices] for column in runs)),
            ),
        ]
    )


def _compare_partition_boundaries(
    _: int, __: list[int], payloads: list[bytes]
) -> pa.Table:
    return parcel_table(_find_duplicate_windows(*deserialize_payloads(payloads)[0])[0])


def _remove_duplicate_spans(
    _: int, __: list[int], payloads: list[bytes], min_bytes: int
) -> pa.Table:
    rows = unpack_text_block(payloads[0])
    data, bounds = as_text_buffer(rows["text"])
    (starts, counts, is_duplicate), _ = deserialize_payloads(payloads[1:])
    starts = starts[is_duplicate == 1]
    counts = counts[is_duplicate == 1]
    # Pad by one position between documents so spans don't merge across document boundaries.
    padded_starts = starts + np.searchsorted(bounds, starts, "right") - 1
    padded_bounds = bounds + np.arange(len(bounds))
    lows, highs = merge_ranges(padded_starts, padded_starts + counts + min_bytes - 1)
    doc_indices = np.searchsorted(padded_bounds, lows, "right") - 1
    span_bounds = np.searchsorted(lows, padded_bounds)

    edges = np.concatenate(
        [
            [0],
            np.stack([lows - doc_indices, highs - doc_indices], 1).ravel(),
            [len(data)],
        ]
    )
    kept_bytes = data[np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))]
    kept_bounds = (bounds - lengths_to_bounds(highs - lows)[span_bounds]).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(kept_bounds), pa.py_buffer(kept_bytes)]
    span_offsets = [
        endpoints - padded_bounds[doc_indices] for endpoints in (lows, highs)
    ]
    spans = pa.StructArray.from_arrays(span_offsets, ["start", "end"])
    result = {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(bounds),
        "removed": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
        "kept": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
    }
    return pa.table(result)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes that occur earlier in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, the `removed` spans and the `kept` bytes.
    Texts are processed as UTF-8 bytes, so a removal may split a character; use `make_valid_utf8`
    to repair it. Earlier means a smaller `doc_id`, or a smaller offset in the same text. Null ids
    sort last, and rows with the same id are ordered by text hash, so only one of a set of duplicate
    rows keeps its bytes. A null text is treated as empty. Other columns are ignored.
    """
    if not 2 <= min_bytes <= SORTED_BLOCK_BYTES:
        raise ValueError(f"min_bytes must be between 2 and {SORTED_BLOCK_BYTES}")
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        text_bytes().alias("text"),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("serial"),
    )
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "serial"
    sorted_df = (
        input_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    corpus_df = materialise(
        pack_text_blocks(sorted_df), "corpus", **LARGE_ROW_PARQUET_OPTIONS
    )

    with TempTables(docs.sparkSession, "suffixes") as temp_tables:
        ranges = get_num_ranges(3 * total_size(corpus_df) / min_bytes)
        spans_df = map_messages(
            corpus_df, partial(_scatter_spans, min_bytes=min_bytes, ranges=ranges)
        )
        classified_df = temp_tables.write(
            process_requests(spans_df, _classify_spans), **LARGE_ROW_PARQUET_OPTIONS
        )
        extract_fn = partial(_extract_passages, min_bytes=min_bytes)
        passages_df = map_by_target(
            [corpus_df, classified_df],
            extract_fn,
            f"{MESSAGE_SCHEMA}, size BIGINT, wanted BIGINT",
        )
        passages_df = temp_tables.write(passages_df, **LARGE_ROW_PARQUET_OPTIONS)
        describe_fn = partial(_describe_windows, min_bytes=min_bytes)
        matches_df = map_suffix_array(
            passages_df, min_bytes, describe_fn, _compare_adjacent_windows, temp_tables
        )
        matches_df = materialise(
            matches_df.union(classified_df), "repeats", **LARGE_ROW_PARQUET_OPTIONS
        )

    is_boundary = F.col("target") == _BOUNDARY_TARGET
    boundary_matches_df = map_by_target(
        [matches_df.filter(is_boundary)], _compare_partition_boundaries
    )
    sources = [corpus_df, matches_df.filter(~is_boundary), boundary_matches_df]
    return map_by_target(
        sources, partial(_remove_duplicate_spans, min_bytes=min_bytes), _RESULT_SCHEMA
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and summarize the result per document."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

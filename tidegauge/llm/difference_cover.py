"""Distributed suffix sorting with the difference cover {1, 2} modulo 3.

This is DC3 (Kärkkäinen, Sanders and Burkhardt, 2006), with every sort done as a sample sort over
the whole cluster (Kulla and Sanders, 2007):

1. Sort and rank the symbol triples at the sample positions, those not divisible by 3.
2. Rank the sample suffixes by recursing on the reduced string of triple ranks, which is two thirds
   as long.
3. Merge in the remaining suffixes. Any two suffixes reach sample positions at a common offset of
   at most two, so two symbols and a rank are enough to compare them.

The text is split into independent blocks, and suffixes are sorted only by their first `depth`
symbols. Each recursion level divides that depth by three, so the number of levels is fixed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidegauge.llm.arrays import dense_ranks, lexicographic_argsort
from tidegauge.llm.blocks import (
    LARGE_ROW_PARQUET_OPTIONS,
    LOCAL_SENDER,
    process_requests,
    pack,
    serialize_segments,
    parcel_table,
    map_messages,
    map_by_target,
    get_num_ranges,
    scatter,
    unpack,
    deserialize_payloads,
    with_local_state,
)
from tidegauge.runtime import TempTables

Columns = list[np.ndarray]

# These bound the size of the sample collected to the driver to choose a sort's splitters.
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 24

# At or below this depth, sorting suffixes directly by their symbols is cheaper than recursing.
DIRECT_DEPTH = 4

# A global rank holds the rank within its range in this many low bits, and the range ID above them.
_RANK_BITS = 26


@dataclass(frozen=True)
class _RecursionLevel:
    """The blocks that hold the string at one recursion level.

    `read` returns a block's symbols and a mask of the suffixes selected for sorting. `size` and
    `wanted` estimate the total number of symbols and selected suffixes across all blocks.
    """

    blocks: DataFrame
    read: Callable[[Columns], Columns]
    size: float
    wanted: float
    depth: int


@dataclass(frozen=True)
class _SortSpec:
    """Sort callbacks that select a block's `positions`, build their `keys` and `rank` locally."""

    positions: Callable[[Columns], np.ndarray]
    keys: Callable[[int, Columns, np.ndarray], Columns]
    rank: Callable[..., np.ndarray]
    count: float


def _symbols_at(symbols: np.ndarray, positions: np.ndarray, count: int) -> Columns:
    padded = np.concatenate([symbols, np.zeros(count + 4, symbols.dtype)])
    return [padded[offset:][positions] for offset in range(count)]


def _sample_positions(length: int) -> np.ndarray:
    """Return positions 1, 4, 7, ... followed by 2, 5, 8, ..., up to two positions past the end."""
    return np.concatenate([np.arange(start, length + 2, 3) for start in (1, 2)])


def _mark_wanted_samples(suffix_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the samples at most two positions after a selected suffix."""
    is_needed = np.zeros(len(suffix_mask) + 2, bool)
    for offset in range(3):
        is_needed[offset : offset + len(suffix_mask)] |= suffix_mask != 0
    return np.concatenate([is_needed[1::3], is_needed[2::3]])


def _read_base_level(columns: Columns) -> Columns:
    return columns[:2]


def _encode_byte_triples(columns: Columns) -> Columns:
    """Build the first reduced string by packing each sample's three bytes into one integer.

    The packed values preserve lexicographic order, so the triples need no ranking.
    """
    data, suffix_mask = columns[:2]
    first, second, third = _symbols_at(data, _sample_positions(len(data)), 3)
    return [first << 16 | second << 8 | third, _mark_wanted_samples(suffix_mask)]


def _rank_by_keys(*keys: np.ndarray) -> np.ndarray:
    return dense_ranks(*keys)[0]


def _rank_by_merging(
    residue: np.ndarray,
    head: np.ndarray,
    second: np.ndarray,
    near: np.ndarray,
    far: np.ndarray,
) -> np.ndarray:
    """Rank suffixes from their first two symbols and the ranks of their next two sample suffixes.

    Each pair of residue classes has its own sort key. A suffix's rank is its position within its
    own class and the next one combined, plus the number of smaller suffixes in the third class.
    """
    pairwise_keys = [
        (head, np.where(residue == 0, near, far)),
        (near,),
        (head, second, far),
    ]
    ranks = np.zeros(len(residue), np.int64)
    for residue_class, keys in enumerate(pairwise_keys):
        rows = np.flatnonzero(residue != (residue_class + 2) % 3)
        rows = rows[lexicographic_argsort(*(key[rows] for key in keys))]
        in_class = residue[rows] == residue_class
        ranks[rows] += np.where(in_class, np.arange(len(rows)), np.cumsum(in_class))
    return ranks


def _wanted_positions(
    read: Callable[[Columns], Columns], columns: Columns
) -> np.ndarray:
    return np.flatnonzero(read(columns)[1])


def _triple_sort_spec(level: _RecursionLevel) -> _SortSpec:
    read = level.read
    return _SortSpec(
        lambda columns: _sample_positions(len(read(columns)[0])),
        lambda _, columns, positions: _symbols_at(read(columns)[0], positions, 3),
        _rank_by_keys,
        level.size * 2 / 3,
    )


def _direct_sort_spec(level: _RecursionLevel) -> _SortSpec:
    read, depth = level.read, level.depth

    def build_keys(block_id: int, columns: Columns, positions: np.ndarray) -> Columns:
        # Break ties by block so that any number of equal suffixes can be split across ranges.
        tie_breaker = np.full(len(positions), block_id % 65_521)
        return [*_symbols_at(read(columns)[0], positions, depth), tie_breaker]

    return _SortSpec(
        partial(_wanted_positions, read), build_keys, _rank_by_keys, level.wanted
    )


def _merge_sort_spec(level: _RecursionLevel) -> _SortSpec:
    """Build the merge step's sort spec. A block's last column must hold its needed sample ranks."""
    read = level.read

    def build_keys(_: int, columns: Columns, positions: np.ndarray) -> Columns:
        symbols, suffix_mask = read(columns)
        ranks = np.zeros(len(symbols) + 2, np.int64)
        ranks[_sample_positions(len(symbols))[_mark_wanted_samples(suffix_mask)]] = (
            columns[-1]
        )
        residue, (head, second) = positions % 3, _symbols_at(symbols, positions, 2)
        near = ranks[positions + (residue == 0)]
        far = ranks[positions + 1 + (residue != 1)]
        return [residue, head, second, near, far]

    return _SortSpec(
        partial(_wanted_positions, read), build_keys, _rank_by_merging, level.wanted
    )


def _sample_splitters(blocks: DataFrame, spec: _SortSpec) -> Columns:
    """Choose splitters for ranges of roughly equal size, from a deterministic sample of keys."""
    sample_rate = (
        min(get_num_ranges(spec.count), MAX_RANGES) * SAMPLES_PER_RANGE / spec.count
    )

    def sample_keys(block_id: int, payload: bytes) -> pa.Table:
        columns = unpack(payload)
        positions = spec.positions(columns)
        sampled = np.random.default_rng(block_id).choice(
            positions, math.ceil(sample_rate * len(positions))
        )
        return parcel_table(
            [(block_id, block_id, pack(*spec.keys(block_id, columns, sampled)))]
        )

    keys, _ = deserialize_payloads(
        map_messages(blocks, sample_keys).toArrow()["payload"].to_pylist()
    )
    step = max(SAMPLES_PER_RANGE, len(keys[0]) // MAX_RANGES)
    splitter_indices = lexicographic_argsort(spec.rank(*keys))[step::step]
    return [key[splitter_indices] for key in keys]


def _rank_keys_and_splitters(
    spec: _SortSpec, keys: Columns, splitters: Columns
) -> Columns:
    """Rank a block's keys and the splitters together. Return key and sorted splitter ranks."""
    ranks = spec.rank(*map(np.concatenate, zip(keys, splitters)))
    return [ranks[: len(keys[0])], np.sort(ranks[len(keys[0]) :])]


def _compute_global_ranks(blocks: DataFrame, spec: _SortSpec) -> DataFrame:
    """Rank each block's positions globally, returning messages to be read by `_decode_ranks`."""
    splitters = _sample_splitters(blocks, spec)

    def request_ranks(block_id: int, payload: bytes) -> pa.Table:
        columns = unpack(payload)
        keys = spec.keys(block_id, columns, spec.positions(columns))
        ranks, splitter_ranks = _rank_keys_and_splitters(spec, keys, splitters)
        row_by_rank = np.full(ranks.max() + 1, -1)
        row_by_rank[ranks] = np.arange(len(ranks))
        distinct_ranks = np.flatnonzero(row_by_rank >= 0)
        distinct_keys = (key[row_by_rank[distinct_ranks]] for key in keys)
        requests = scatter(
            block_id, np.searchsorted(splitter_ranks, distinct_ranks), *distinct_keys
        )
        return with_local_state(
            block_id, requests, np.cumsum(row_by_rank >= 0)[ranks] - 1
        )

    def rank_range(range_id: int, payloads: list[bytes]) -> list[bytes]:
        keys, bounds = deserialize_payloads(payloads)
        if bounds[-1] >> _RANK_BITS:
            raise ValueError("there are too many suffixes for one sort")
        return serialize_segments(bounds, range_id << _RANK_BITS | spec.rank(*keys))

    return process_requests(map_messages(blocks, request_ranks), rank_range)


def _decode_ranks(payloads: list[bytes]) -> np.ndarray:
    (inverse_indices,), ((ranks,), _) = unpack(payloads[0]), deserialize_payloads(
        payloads[1:]
    )
    return ranks[inverse_indices]


def _make_reduced_level(
    level: _RecursionLevel, blocks: DataFrame, read: Callable[[Columns], Columns]
) -> _RecursionLevel:
    return _RecursionLevel(
        blocks, read, level.size * 2 / 3, level.wanted * 2 / 3, -(-level.depth // 3)
    )


def _reduce_by_triple_ranks(
    level: _RecursionLevel, temp_tables: TempTables
) -> _RecursionLevel:
    """Build the next recursion level, whose symbols are the ranks of this one's sample triples."""
    read = level.read

    def reduce_block(block_id: int, _: list[int], payloads: list[bytes]) -> pa.Table:
        sample_mask = _mark_wanted_samples(read(unpack(payloads[0]))[1])
        return parcel_table(
            [(block_id, LOCAL_SENDER, pack(_decode_ranks(payloads[1:]), sample_mask))]
        )

    triple_ranks = _compute_global_ranks(level.blocks, _triple_sort_spec(level))
    blocks = temp_tables.write(
        map_by_target([level.blocks, triple_ranks], reduce_block),
        **LARGE_ROW_PARQUET_OPTIONS,
    )
    return _make_reduced_level(level, blocks, _read_base_level)


def _with_sample_ranks(
    level: _RecursionLevel, reduced: _RecursionLevel, temp_tables: TempTables
) -> _RecursionLevel:
    """Rank the suffixes of the `reduced` string, and append the ranks to the level's blocks."""

    def append_ranks(block_id: int, _: list[int], payloads: list[bytes]) -> pa.Table:
        return parcel_table(
            [(block_id, LOCAL_SENDER, payloads[0] + pack(_decode_ranks(payloads[1:])))]
        )

    def release_blocks(finished_level: _RecursionLevel) -> None:
        if finished_level.blocks is not level.blocks:
            temp_tables.release(finished_level.blocks)

    if reduced.depth <= DIRECT_DEPTH:
        sortable_level = reduced
        spec = _direct_sort_spec(reduced)
    else:
        sortable_level = _with_sample_ranks(
            reduced, _reduce_by_triple_ranks(reduced, temp_tables), temp_tables
        )
        spec = _merge_sort_spec(sortable_level)
        release_blocks(reduced)
    ranks = _compute_global_ranks(sortable_level.blocks, spec)
    blocks = temp_tables.write(
        map_by_target([level.blocks, ranks], append_ranks), **LARGE_ROW_PARQUET_OPTIONS
    )
    release_blocks(sortable_level)
    return replace(level, blocks=blocks)


def map_suffix_array(
    blocks: DataFrame,
    depth: int,
    extract_values: Callable[[Columns, np.ndarray], Columns],
    handler: Callable[[int, Columns], pa.Table],
    temp_tables: TempTables,
) -> DataFrame:
    """Sort the selected suffixes of all blocks and call `handler` on each suffix array range.

    A block's payload starts with a column of bytes and a mask of the selected suffixes. The mask
    must select at least one suffix, and each must be at least `depth` bytes long. The `size` and
    `wanted` columns of `blocks` count the bytes and the selected suffixes.

    `extract_values(columns, positions)` returns the values that represent a block's suffixes.
    `handler(range_id, values)` receives them in suffix order and returns messages. Suffixes that
    share their first `depth` bytes are adjacent in no particular order, and may span ranges.
    """
    size, num_suffixes = blocks.selectExpr("sum(size)", "sum(wanted)").first()
    if not num_suffixes:
        return blocks.select("target", "sender", "payload").limit(0)
    text_level = _RecursionLevel(blocks, _read_base_level, size, num_suffixes, depth)
    ranked_level = _with_sample_ranks(
        text_level,
        _make_reduced_level(text_level, blocks, _encode_byte_triples),
        temp_tables,
    )
    spec = _merge_sort_spec(ranked_level)
    splitters = _sample_splitters(ranked_level.blocks, spec)

    def scatter_suffixes(block_id: int, payload: bytes) -> pa.Table:
        columns = unpack(payload)
        positions = spec.positions(columns)
        keys = spec.keys(block_id, columns, positions)
        ranks, splitter_ranks = _rank_keys_and_splitters(spec, keys, splitters)
        order = lexicographic_argsort(ranks)
        keys_and_values = [
            *(key[order] for key in keys),
            *extract_values(columns, positions[order]),
        ]
        return parcel_table(
            scatter(
                block_id,
                np.searchsorted(splitter_ranks, ranks[order]),
                *keys_and_values,
            )
        )

    def merge_range(range_id: int, _: list[int], payloads: list[bytes]) -> pa.Table:
        keys_and_values, _ = deserialize_payloads(payloads)
        order = lexicographic_argsort(spec.rank(*keys_and_values[: len(splitters)]))
        return handler(
            range_id, [values[order] for values in keys_and_values[len(splitters) :]]
        )

    return map_by_target(
        [map_messages(ranked_level.blocks, scatter_suffixes)], merge_range
    )

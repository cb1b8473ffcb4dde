"""Vectorised building blocks for the work that tasks do on their share of the data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = values ^ (values >> 30)
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        mixed *= multiplier
        mixed ^= mixed >> shift
    return mixed


def lengths_to_bounds(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive segments of the given lengths start, followed by where the last ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """The number of the segment that each element lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers in each segment, which may be empty."""
    return np.diff(lengths_to_bounds(values)[bounds])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open ranges cover, in order. Ranges that touch are joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the rows that differ from the one before in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    firsts = np.flatnonzero(mark_run_starts(ordered))
    return ordered[firsts], np.diff(firsts, append=len(ordered))


def _radix_digits(columns: Sequence[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """The significant bits of integer columns in digits of `width` bits, lowest first."""
    digit, used = 0, 0
    for column in reversed(columns):
        rest = (column - column.min()).astype(np.uint64)
        bits = int(rest.max()).bit_length()
        while bits:
            taken = min(bits, width - used)
            digit = digit | (rest & ((1 << taken) - 1)) << used
            rest >>= taken
            bits, used = bits - taken, used + taken
            if used == width:
                yield digit
                digit, used = 0, 0
    if used:
        yield digit


def lexicographic_argsort(*columns: np.ndarray) -> np.ndarray:
    """The stable order of rows by integer columns, of which the first counts most.

    NumPy sorts plain integers several times faster than it sorts indices, so each pass sorts one
    wide digit with the row's place packed beneath it.
    """
    order = np.arange(len(columns[0]))
    if len(order) < 2:
        return order
    place_bits = (len(order) - 1).bit_length()
    places = order.astype(np.uint64)
    for digit in _radix_digits(columns, 64 - place_bits):
        keys = digit[order]
        keys <<= place_bits
        keys |= places
        keys.sort()
        keys &= (1 << place_bits) - 1
        order = order[keys.view(np.int64)]
    return order


def dense_ranks(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's rank among the distinct rows, and the first row of every rank."""
    order = lexicographic_argsort(*columns)
    is_new = mark_run_starts(*(column[order] for column in columns))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks, order[is_new]

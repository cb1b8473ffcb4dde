"""Vectorised word splitting and hashing for batches of texts, with no per-word Python objects.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words and n-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidegauge.llm.arrays import GOLDEN_GAMMA, lengths_to_bounds, expand_ranges, mix64


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 texts. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Byte ranges of words. The words of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def as_text_buffer(column: pa.Array) -> TextBuffer:
    """Return a `TextBuffer` view of a binary Arrow array, which must not contain nulls."""
    _, offsets, data = column.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    bounds = np.frombuffer(offsets, offset_dtype, column.offset + len(column) + 1)[
        column.offset :
    ]
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return TextBuffer(content, (bounds - bounds[0]).astype(np.int64))


def iter_batch_slices(column: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch on text boundaries into slices of about `target_bytes`, to bound task memory."""
    starts = as_text_buffer(column).bounds[:-1]
    split_points = np.flatnonzero(np.diff(starts // target_bytes, prepend=-1)).tolist()
    return map(slice, split_points, [*split_points[1:], len(column)])


def find_words(texts: TextBuffer) -> WordSpans:
    data, bounds = texts
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, bounds))


def uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = expand_ranges(0, chunk_counts) << 3
    values = uint64_view(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    values <<= (
        np.maximum(chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0).view(
            np.uint64
        )
        << 3
    )
    values += chunk_offsets.view(np.uint64) * GOLDEN_GAMMA
    prefix_sums = lengths_to_bounds(mix64(values).view(np.int64))
    return mix64(
        (np.diff(prefix_sums[lengths_to_bounds(chunk_counts)]) + lengths).view(
            np.uint64
        )
    )


def hash_lowercase_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words after ASCII lowercasing, and each text's word offsets."""
    texts = as_text_buffer(column)
    words = find_words(texts)
    is_uppercase = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
    lowercased = texts.data | (is_uppercase.view(np.uint8) << 5)
    return hash_spans(lowercased, words.starts, words.ends), words.bounds


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-grams of `length` words that begin at `starts`."""
    combined = hashes[starts]
    for offset in range(1, length):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset:][starts]
    return mix64(combined + np.uint64(length))

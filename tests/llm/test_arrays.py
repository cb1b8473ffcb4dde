import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import split_lowercase_words
from tidegauge.llm.arrays import (
    lengths_to_bounds,
    dense_ranks,
    lexicographic_argsort,
    merge_ranges,
)
from tidegauge.llm.blocks import pack, serialize_segments, unpack, deserialize_payloads
from tidegauge.llm.words import hash_lowercase_words, iter_batch_slices

NUMBERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)


@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS)))
def test_argsort_is_stable_and_ranks_are_dense(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert lexicographic_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )
    ranks, first_indices = dense_ranks(*columns)
    assert ranks.tolist() == list(map(sorted(set(rows)).index, rows))
    assert first_indices.tolist() == list(map(rows.index, sorted(set(rows))))


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merge_ranges_returns_maximal_contiguous_ranges(ranges):
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    covered = {start + offset for start, length in ranges for offset in range(length)}
    merged_starts, merged_ends = merge_ranges(starts, starts + lengths)
    assert merged_starts.tolist() == sorted(
        pos for pos in covered if pos - 1 not in covered
    )
    assert merged_ends.tolist() == sorted(
        pos + 1 for pos in covered if pos + 1 not in covered
    )


@given(st.lists(st.lists(NUMBERS)))
def test_pack_unpack_round_trip(columns):
    payload = pack(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in unpack(payload)] == columns


@given(st.lists(st.lists(st.tuples(NUMBERS, NUMBERS)), min_size=1))
def test_segments_round_trip_batched_or_individually(segments):
    segment_arrays = [np.array(rows, np.int64).reshape(-1, 2).T for rows in segments]
    columns = np.hstack(segment_arrays)
    bounds = lengths_to_bounds(list(map(len, segments)))
    for payloads in (
        serialize_segments(bounds, *columns),
        [pack(*segment) for segment in segment_arrays],
    ):
        assert all(
            map(np.array_equal, deserialize_payloads(payloads), (columns, bounds))
        )
        assert all(map(np.array_equal, map(unpack, payloads), segment_arrays))


@given(st.lists(st.text("aaaAéÉ\0 \n\x0b\x1c", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    column = pa.array([b"skipped", *map(str.encode, texts)])[1:]
    hashes, bounds = hash_lowercase_words(column)
    words = [word for text in texts for word in split_lowercase_words(text)]
    assert np.diff(bounds).tolist() == [
        len(split_lowercase_words(text)) for text in texts
    ]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert [
        text
        for batch_slice in iter_batch_slices(column, 16)
        for text in texts[batch_slice]
    ] == texts

import random
import string
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    read_input_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from tidegauge.llm import packing, vocabularies
from tidegauge.llm.encoding import text_encoder
from tidegauge.llm.vocabularies import vocabulary_path

BPE_TOKENIZER_PATH = vocabulary_path("word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = ["'s", "<|endoftext|>", *" \n.,'eİΣ\xa0\u0301\u0344\u0f73"]


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()


def sequence_sizes(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    sizes = []
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        sizes.append(sum(lengths))
    assert max(sizes) <= capacity
    return sizes


@pytest.fixture(scope="module")
def encoders():
    return text_encoder(Path(BPE_TOKENIZER_PATH).read_bytes()), Tokenizer.from_file(
        BPE_TOKENIZER_PATH
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_encoder_matches_full_text_tokenization(encoders, texts):
    word_encoder, tokenizer = encoders
    ids, bounds = word_encoder(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, bounds[1:-1])
    ] == expected


def test_word_encoder_matches_tokenizer_on_random_unicode_words(encoders):
    (word_encoder, tokenizer), rng = encoders, random.Random(0)
    letters = list(filter(str.isalpha, map(chr, range(0x600))))
    punctuation = string.punctuation
    words = (
        rng.choices(letters, k=4) + rng.choices(punctuation, k=2) for _ in range(20_000)
    )
    text = " ".join(
        "".join(word[rng.randrange(5) : rng.randrange(4, 7)]) for word in words
    )
    ids, _ = word_encoder(pa.array([text.encode()]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("limit", ["CACHE_SLOTS", "CACHED_ID_BYTES"])
def test_word_cache_encodes_all_words_when_full(monkeypatch, limit):
    monkeypatch.setattr(vocabularies, limit, 2)
    cache = vocabularies.WordCache(
        lambda words: pa.array(
            [[len(word)] for word in words], vocabularies.TOKEN_IDS_TYPE
        )
    )
    for _ in range(2):
        ((ids, bounds),) = cache.encode(
            pa.array([b"no", b"a bb ccc", b"", b"dddd a"])[1:]
        )
        assert (ids.tolist(), bounds.tolist()) == ([1, 2, 3, 4, 1], [0, 3, 3, 5])


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4), min_size=1, max_size=5))
def test_best_bin_fill_is_optimal_and_prefers_longer_pieces(counts):
    lengths = sorted(counts, reverse=True)
    candidates = product(*(range(counts[length] + 1) for length in lengths))
    _, best = max(
        (total, fill) for fill in candidates if (total := np.dot(fill, lengths)) <= 30
    )
    expected = {length: copies for length, copies in zip(lengths, best) if copies}
    assert packing.find_best_bin_fill(dict(sorted(counts.items())), 30) == expected


def test_bin_plan_for_billions_of_pieces_is_compact_and_uses_each_piece_once():
    rng = random.Random(0)
    counts = {length: rng.randrange(1, 10**9) for length in range(1, 257)}
    plan = list(packing.plan_bins(counts, 256))
    used_counts = Counter()
    for fill, num_bins in plan:
        used_counts.update(
            {length: copies * num_bins for length, copies in fill.items()}
        )
    assert used_counts == counts and len(plan) < 1000


def test_sequence_packing_matches_reference_with_low_padding(spark, data_dir):
    packed_rows = packing.sequence_packing(spark, data_dir).collect()
    expected = expected_pieces(read_input_rows(data_dir), BPE_TOKENIZER_PATH, 2048)
    assert_same_rows(
        (row[:5] for row in packed_rows), ((*e[:4], zlib.crc32(e[4])) for e in expected)
    )
    sizes = sequence_sizes(packed_rows, 2048)
    assert len(sizes) <= 1.01 * sum(sizes) / 2048


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary):
    path = vocabulary_path(vocabulary)
    docs_df = make_documents_df(spark, edge_case_rows())
    pieces_df = packing.tokenize_and_split(
        with_conflicting_columns(docs_df, "piece", "ids"), path, 64
    )
    packed_df = packing.pack_pieces(pieces_df.selectExpr("*", "'mine' AS offset"), 64)
    packed_rows = packed_df.collect()
    sequence_sizes(packed_rows, 64)
    ids = dict(
        packing.build_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    actual = (
        (*row[:4], ids[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    )
    assert_same_rows(actual, expected_pieces(edge_case_rows(), path, 64))


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(500).selectExpr("id", "id % 7 + 1 AS length")
    single_partition, multi_partition = (
        packing.pack_pieces(pieces_df.repartition(n), 10).collect() for n in (1, 5)
    )
    assert_same_rows(single_partition, multi_partition)


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_pieces(
        packing.tokenize_and_split(make_documents_df(spark, []), BPE_TOKENIZER_PATH)
    ).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            spark.sql("VALUES (0), (5), (11), (NULL)").toDF("length"), 10
        )

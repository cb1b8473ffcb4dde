import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.brute_force import split_lowercase_words, unigram_scores
from tests.llm.corpora import (
    make_documents_df,
    read_input_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from tidegauge.llm import scoring
from tidegauge.llm.scoring import ModelSettings, score_documents


def quantised_scores(texts, held_out, settings):
    """Score texts with a reference n-gram model that uses a dict instead of a Bloom filter."""

    def extract_ngrams(text):
        tokens = (None, *split_lowercase_words(text), None)
        return [
            tokens[max(0, end - settings.order) : end]
            for end in range(2, len(tokens) + 1)
        ]

    def quantised_count(ngram):
        return 0.75 * 2 ** counts[ngram].bit_length() - 0.5 if counts[ngram] else 0

    train_ngrams = (
        ngram
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for ngram in extract_ngrams(text)
    )
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    total = sum(quantised_count(ngram) + 1 for ngram in counts if len(ngram) == 1) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (quantised_count(ngram) + 1) / total
        context_count = quantised_count(ngram[:-1])
        weight = settings.context_weight / (context_count + settings.context_prior)
        return weight * quantised_count(ngram) + (
            1 - weight * context_count
        ) * probability(ngram[1:])

    return [
        sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text))
        for text in texts
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    settings = ModelSettings()
    hashes = rng.integers(0, 2**64, 100_000, np.uint64)
    levels = rng.geometric(0.5, len(hashes)) - 1
    segment = scoring.build_segment(hashes, levels, settings)
    segment_ids = np.zeros(len(hashes), np.int64)
    actual = scoring.probe_levels(
        segment, np.array([0, len(segment)]), segment_ids, hashes, settings.probes
    )
    assert (actual >= levels).all() and (actual > levels).mean() < 0.01


def test_bloom_lm_scores_has_exact_baseline_and_beats_it_on_held_out_text(
    spark, data_dir
):
    ids, texts = zip(*read_input_rows(data_dir))
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    scored_rows = scoring.bloom_lm_scores(spark, data_dir).collect()
    expected = zip(ids, held_out, *zip(*unigram_scores(texts, held_out)))
    assert_same_rows((row[:6] for row in scored_rows), expected)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


@pytest.mark.parametrize(
    ("order", "max_broadcast_bytes"), [(1, 0), (2, 1 << 27), (3, 200_000)]
)
def test_high_precision_bloom_filter_matches_reference_model(
    spark, order, max_broadcast_bytes
):
    settings = ModelSettings(
        order, bits_per_entry=64, max_broadcast_bytes=max_broadcast_bytes
    )
    ids, texts = zip(*edge_case_rows(), (7, "A b AB ab th er"))
    held_out = [doc_id in (3, 7) for doc_id in ids]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, zip(ids, texts)), "held_out", "score"
    )
    scored_rows = score_documents(
        docs_df, F.col("doc_id").isin(3, 7), settings
    ).collect()
    baseline = unigram_scores(texts, held_out)
    expected_scores = quantised_scores(texts, held_out, settings)
    assert_same_rows(
        (row[:6] for row in scored_rows), zip(ids, held_out, *zip(*baseline))
    )
    assert sorted(row.score for row in scored_rows) == pytest.approx(
        sorted(expected_scores), rel=1e-4
    )


def test_word_order_affects_score_with_broadcast_or_partitioned_filter(spark):
    words = [f"w{i}" for i in range(50)]
    rows = [(n, " ".join(words)) for n in range(1, 300)]
    docs_df = make_documents_df(
        spark, [*rows, (0, " ".join(random.Random(0).sample(words, 50)))]
    )
    broadcast_df, partitioned_df = (
        score_documents(
            docs_df, F.col("doc_id") < 2, ModelSettings(max_broadcast_bytes=limit)
        )
        for limit in (1 << 20, 1000)
    )
    assert sorted(broadcast_df.collect()) == sorted(partitioned_df.collect())
    shuffled, ordered = sorted(broadcast_df.collect())[:2]
    assert ordered.score > shuffled.score + 40
    assert ordered.base_score == pytest.approx(shuffled.base_score)


def test_handles_empty_training_set(spark):
    assert score_documents(make_documents_df(spark, []), F.lit(False)).collect() == []
    scored_df = score_documents(make_documents_df(spark, [(1, "a b")]), F.lit(True))
    assert scored_df.collect() == [(1, True, 3, 0, 0, 0.0, 0.0)]

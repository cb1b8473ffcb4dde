import hashlib
import random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    read_input_rows,
    generate_text,
    with_conflicting_columns,
)
from tidegauge.llm import blocks, repeats
from tidegauge.llm.difference_cover import map_suffix_array
from tidegauge.runtime import TempTables


def assert_matches_brute_force(spark, rows, min_bytes):
    """Assert that substring deduplication matches brute force. `rows` must be in corpus order."""
    docs_df = make_documents_df(spark, random.Random(0).sample(rows, len(rows)))
    result_df = repeats.remove_duplicate_substrings(
        with_conflicting_columns(docs_df, "kept", "removed"), min_bytes
    )
    actual = [
        (*row[:2], list(map(tuple, row.removed)), row.kept)
        for row in result_df.collect()
    ]
    ids, texts = zip(*rows)
    assert_same_rows(
        actual, zip(ids, *zip(*remove_repeated_substrings(texts, min_bytes)))
    )


def test_suffixes_are_sorted_across_blocks(spark):
    rng, depth = np.random.default_rng(0), 40
    texts = [(rng.random(size) < 0.05) * 255 for size in (40, 41, 42, 2000, 3001)]
    texts.append(np.tile([0, 1], 500))
    rows = []
    for block_id, text in enumerate(texts):
        suffix_mask = np.arange(len(text)) <= len(text) - depth
        rows.append(
            (
                block_id,
                blocks.LOCAL_SENDER,
                blocks.pack(text, suffix_mask),
                len(text),
                int(suffix_mask.sum()),
            )
        )
    blocks_df = spark.createDataFrame(
        rows, f"{blocks.MESSAGE_SCHEMA}, size BIGINT, wanted BIGINT"
    )
    pack = blocks.pack
    parcel_table = blocks.parcel_table
    with TempTables(spark, "sort") as temp_tables:
        ranges = map_suffix_array(
            blocks_df,
            depth,
            lambda columns, positions: [
                columns[0][positions + offset] for offset in range(depth)
            ],
            lambda range_id, values: parcel_table([(range_id, 0, pack(*values))]),
            temp_tables,
        ).collect()
    columns, bounds = blocks.deserialize_payloads(
        [row.payload for row in sorted(ranges)]
    )
    suffixes = [
        text[start:][:depth].tolist()
        for text in texts
        for start in range(len(text) - depth + 1)
    ]
    assert np.stack(columns, 1).tolist() == sorted(suffixes)
    assert np.diff(bounds).max() < len(suffixes) / 5


def test_suffix_array_dedup_matches_brute_force(spark, data_dir):
    ids, texts = zip(*read_input_rows(data_dir))
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in zip(
            ids, remove_repeated_substrings(texts)
        )
    ]
    assert_same_rows(repeats.suffix_array_dedup(spark, data_dir).collect(), expected)


def test_handles_edge_cases_frequent_passages_and_min_length_boundary(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(repeats, "WINDOWS_PER_CHUNK", 1000)
    monkeypatch.setattr(repeats, "SORTED_BLOCK_BYTES", 10_000)
    passage = generate_text(1, 40, "de")
    long_text = generate_text(2, 30_000)
    base_text = generate_text(3, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 5, 20, 9000),
        base_text,
    ]
    texts += [
        f"<{base_text[:99]}>",
        f"<{base_text[150:250]}>",
        base_text[300:360],
        base_text[360:420],
    ]
    texts += [base_text[:100] + base_text[200:300], base_text[:100], base_text[:100]]
    texts += [
        f"{generate_text(n, 9)} {passage} {generate_text(-n, 9)}" for n in range(300)
    ]
    duplicate_row = (9000, generate_text(4, 50))
    rows = [*enumerate(texts, -3), duplicate_row, duplicate_row, (None, passage)]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize("min_bytes", [2, 14])
def test_binary_alphabet_texts_match_brute_force(spark, monkeypatch, min_bytes):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1500)
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(150)]
    assert_matches_brute_force(spark, list(enumerate(texts)), min_bytes)


def test_handles_empty_and_duplicate_free_input(spark):
    assert (
        repeats.remove_duplicate_substrings(make_documents_df(spark, [])).collect()
        == []
    )
    assert_matches_brute_force(spark, [(1, generate_text(1, 100)), (2, None)], 100)

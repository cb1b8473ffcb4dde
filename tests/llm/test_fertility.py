import math
import random
from collections import Counter
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.llm.brute_force import base_quality_counts, split_words
from tests.llm.corpora import (
    make_documents_df,
    read_input_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidegauge.llm import fertility
from tidegauge.llm.vocabularies import (
    load_sentencepiece,
    load_tiktoken,
    vocabulary_path,
)


def assert_base_rules(results, input_rows):
    counts = [(doc_id, *base_quality_counts(text)) for doc_id, text in input_rows]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts]
    assert_same_rows((row[:7] for row in results), expected)
    assert not any(row.kept and row.base_failed for row in results)


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, data_dir):
    results = fertility.fertility_quality(spark, data_dir).collect()
    assert_base_rules(results, read_input_rows(data_dir))
    labels = dict(read_input_rows(data_dir, "labels", ("doc_id", "quality")))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in results if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_base_rules_on_edge_cases_and_threshold_boundaries(spark):
    rng, five_gram = random.Random(0), "v w x y z"
    fragments = ["a", "b", "é#", " ", " ", "\n", "\r\n", "a" * 9, "a" * 8 + "b"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)
    ]
    boundary_texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        *(f"{five_gram} {generate_text(2, n)} {five_gram}" for n in (39, 40)),
    ]
    rows = [*edge_case_rows(), *enumerate(random_texts + boundary_texts, 1000)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "n_words", "script", "language"
    )
    assert_base_rules(fertility.evaluate_quality(docs).collect(), rows)


def test_metrics_match_reference_tokenizers(spark):
    encoding = load_tiktoken(
        Path(vocabulary_path("byte_bpe_multi_50k.tiktoken")).read_bytes()
    )
    model = load_sentencepiece(
        Path(vocabulary_path("piece_bpe_32k.model")).read_bytes()
    )
    script_by_text = {
        generate_text(0, 50): "Latin",
        generate_text(0, 50, "ru"): "Cyrillic",
    }
    script_by_text |= {"𠜎𠜱 日本 a": "Han", "1": "Other"}
    for row in fertility.with_quality_metrics(
        make_documents_df(spark, enumerate(script_by_text))
    ).collect():
        tokens = [
            token
            for word in split_words(row.text)
            for token in encoding.encode(f" {word}")
        ]
        pieces = model.encode(row.text)
        probabilities = [count / len(tokens) for count in Counter(tokens).values()]
        assert row.script == script_by_text[row.text]
        assert row.chars_per_token == row.word_chars / len(tokens)
        assert row.chars_per_piece == row.word_chars / len(pieces)
        assert row.byte_fallback_share == sum(map(model.is_byte, pieces)) / len(pieces)
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )


def test_thresholds_are_applied_per_language(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate(["en", "de", "ru"] * 30)
    ]
    # Synthetic low-quality texts: random characters, and words with out-of-vocabulary characters.
    noise_text = " ".join("".join(rng.choices("qxzjQXZJ79", k=7)) for _ in range(300))
    oov_text = " ".join(f"{word}\U00010348" for word in generate_text(1, 300).split())
    rows += [(100, noise_text, "en"), (101, oov_text, "en")]
    rows += [
        (103, generate_text(103, 300, "ru"), None),
        (104, generate_text(104, 300, "ru"), "rare"),
    ]
    rejected_df = fertility.evaluate_quality(make_documents_df(spark, rows)).filter(
        "NOT kept"
    )
    rejection_reasons = dict(rejected_df.select("doc_id", "rejected_by").collect())
    assert rejection_reasons == {100: "fertility", 101: "byte_fallback"}


def test_empty_table_without_lang_column_returns_no_rows(spark):
    assert (
        fertility.evaluate_quality(make_documents_df(spark, []).drop("lang")).collect()
        == []
    )

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.brute_force import ppm_bits
from tests.llm.corpora import (
    make_documents_df,
    read_input_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidegauge.llm import language
from tidegauge.llm.language import (
    LanguageSettings,
    identify_languages,
    train_language_model,
)

TRAINING_ROWS = [
    (n, generate_text(n, 40, lang), lang)
    for n, lang in enumerate(["en", "de", "ru"] * 5)
]


@pytest.mark.parametrize("order", [0, 2, 4, 7])
def test_code_lengths_match_reference_ppm(spark, order):
    unusable_rows = [(50, None, "en"), (51, "zzz", None), (52, "", "xx")]
    model = train_language_model(
        make_documents_df(spark, TRAINING_ROWS + unusable_rows), LanguageSettings(order)
    )
    texts = [
        generate_text(90, 30),
        generate_text(91, 2, "de"),
        "th",
        "Zzz 日本 " + generate_text(92, 5, "ru"),
        "e",
    ]
    for row in identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        bits = {
            lang: ppm_bits(
                [text for _, text, label in TRAINING_ROWS if label == lang],
                row.text,
                order,
            )
            for lang in ("de", "en", "ru")
        }
        best_lang = min(bits, key=bits.get)
        assert row.lang_pred == best_lang
        assert row.bits_per_byte == pytest.approx(
            bits[best_lang] / len(row.text.encode())
        )
        assert row.score == pytest.approx(
            1 / sum(2 ** (bits[best_lang] - b) for b in bits.values())
        )


def test_pruned_trees_respect_max_leaves_and_probabilities_sum_to_one(spark):
    settings = LanguageSettings(max_leaves=300, documents_per_language=3)
    model = train_language_model(make_documents_df(spark, TRAINING_ROWS), settings)
    assert sum(len(tree[0]["grams"]) for tree in model.trees.values()) == 300
    for tree in model.trees.values():
        for context in (b" the", b"sche", b"????"):
            grams = np.arange(256, dtype=np.uint64) | int.from_bytes(context) << 8
            probabilities = np.exp2(-language.code_lengths(tree, grams))
            assert probabilities.sum() + probabilities[255] == pytest.approx(1)


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    labels = dict(read_input_rows(data_dir, columns=("doc_id", "lang")))
    predictions = language.language_id(spark, data_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and 0.2 < len(is_correct) / len(labels) < 0.3
    assert np.mean(is_correct) >= 0.99


def test_edge_case_rows_are_preserved_and_texts_without_letters_are_undetermined(spark):
    model = train_language_model(
        with_conflicting_columns(make_documents_df(spark, TRAINING_ROWS), "count")
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_rows()), "score", "lang_pred"
    )
    predictions = identify_languages(docs, model).collect()
    assert_same_rows(((row.doc_id, row.text) for row in predictions), edge_case_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (0 < row.score <= 1) == has_letter


def test_ties_are_broken_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    predictions_df = identify_languages(docs, train_language_model(docs))
    assert predictions_df.select("lang_pred", "score").collect() == [("a", 0.5)] * 2


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    assert (
        identify_languages(make_documents_df(spark, [(1, "text")]), model)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_more_labels_than_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            make_documents_df(spark, TRAINING_ROWS), LanguageSettings(max_languages=2)
        )


def test_pruning_retains_rare_language(spark):
    common_lang_rows = [
        (n, generate_text(n, 400, lang), lang)
        for n, lang in enumerate(["en", "de"] * 50)
    ]
    docs = make_documents_df(
        spark, [*common_lang_rows, (100, generate_text(100, 20, "ru"), "ru")]
    )
    model = train_language_model(docs, LanguageSettings(max_leaves=1000))
    assert sum(len(tree[0]["grams"]) for tree in model.trees.values()) == 1000
    held_out_rows = [
        (n, generate_text(200 + n, 30, lang), lang)
        for n, lang in enumerate(["en", "de", "ru"])
    ]
    predictions = (
        identify_languages(make_documents_df(spark, held_out_rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == ["en", "de", "ru"]
    assert list(model.trees) == ["de", "en", "ru"]


def test_code_lengths_are_computed_only_for_uncached_ngrams(spark, monkeypatch):
    model = train_language_model(make_documents_df(spark, TRAINING_ROWS))
    gram_counts = []
    original_code_lengths = language.code_lengths

    def code_lengths_spy(tree, grams):
        gram_counts.append(len(grams))
        return original_code_lengths(tree, grams)

    monkeypatch.setattr(language, "code_lengths", code_lengths_spy)
    texts = [text for _, text, _ in TRAINING_ROWS] + ["#%&"] * 2
    language.compute_text_bits(pa.array(texts, pa.binary()), model)
    assert gram_counts == [3] * len(model.trees)


def test_common_ngram_cache_is_bounded_and_does_not_affect_results(spark, monkeypatch):
    rows = [
        *edge_case_rows(),
        (None, None),
        (7, ""),
        (7, generate_text(7, 30)),
        (7, generate_text(8, 30, "ru")),
    ]
    cache_sizes, results = [], []
    for max_bytes in (0, 10_000, language.COMMON_BYTES):
        monkeypatch.setattr(language, "COMMON_BYTES", max_bytes)
        model = train_language_model(make_documents_df(spark, TRAINING_ROWS))
        cache_sizes.append(
            sum(lengths.nbytes for lengths in model.common_lengths.values())
        )
        results.append(
            identify_languages(make_documents_df(spark, rows), model).collect()
        )
    assert 0 == cache_sizes[0] < cache_sizes[1] < min(10_000, cache_sizes[2])
    assert results[0] == results[1] == results[2]

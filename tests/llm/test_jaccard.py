import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    read_input_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidegauge.llm import blocks, jaccard
from tidegauge.llm.jaccard import JaccardSettings

SETS = st.sets(st.integers(0, 30), min_size=1)


def make_overlapping_rows():
    """Generate short texts from a small vocabulary, so many pairs fall near any threshold."""
    rng = random.Random(0)
    word_lists = (
        rng.sample("abcdefghijklmnopqrst", rng.randint(1, 11)) for _ in range(300)
    )
    return list(enumerate(map(" ".join, word_lists)))


@given(SETS, SETS, st.integers(1, 12))
def test_pair_filters_agree_with_exact_set_operations(left, right, min_overlap):
    arrays = np.array(sorted(left)), np.array(sorted(right))
    assert jaccard.symmetric_difference_lower_bound(*arrays, 3) <= len(left ^ right)
    expected = len(left & right) if len(left & right) >= min_overlap else None
    assert jaccard.intersection_size_if_at_least(*arrays, min_overlap) == expected


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force.jaccard_components(read_input_rows(data_dir))
    assert_same_rows(jaccard.jaccard_components(spark, data_dir).collect(), expected)


def test_components_on_edge_cases_transitive_chains_and_exact_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    words = [f"w{index}" for index in range(200)]
    chained_texts = [" ".join(words[start : start + 60]) for start in range(0, 130, 8)]
    boundary_texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "k l m n o p",
        "k l m n o p q",
    ]
    variant_texts = [
        "A",
        "Two\twords",
        "two  WORDS\n",
        "É",
        "é",
        replace_words(generate_text(103, 30_000), 7, 900),
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(chained_texts + boundary_texts + variant_texts, 200),
        (None, chained_texts[0]),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "component_id")
    actual = jaccard.near_duplicate_components(docs).collect()
    assert_same_rows(actual, brute_force.jaccard_components(rows))


def test_components_of_heavily_overlapping_sets(spark):
    settings = JaccardSettings(width=1, percent=66)
    components_df = jaccard.near_duplicate_components(
        make_documents_df(spark, make_overlapping_rows()), settings
    )
    assert_same_rows(
        components_df.collect(),
        brute_force.jaccard_components(make_overlapping_rows(), 1, 66),
    )


@pytest.mark.parametrize("percent", [50, 75])
def test_finds_all_similar_pairs_of_distinct_sets(spark, percent):
    doc_id_by_set = {
        brute_force.shingle_set(text, 1): doc_id
        for doc_id, text in reversed(make_overlapping_rows())
    }
    sets = sorted(doc_id_by_set, key=doc_id_by_set.get)
    links = brute_force.jaccard_links(sets, percent)
    expected = [
        (doc_id_by_set[sets[i]], doc_id_by_set[sets[j]], links[i, j]) for i, j in links
    ]
    pairs_df = jaccard.find_similar_pairs(
        make_documents_df(spark, make_overlapping_rows()), JaccardSettings(1, percent)
    )
    assert_same_rows(pairs_df.collect(), expected)


def test_near_duplicates_and_boilerplate_need_few_verifications(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard._verified

    def verify_spy(pairs_df, *args):
        verified_pairs.extend(pairs_df.collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rng = random.Random(0)
    base_text = generate_text(0, 200)
    footer = generate_text(1, 85)
    near_duplicates = [
        replace_words(base_text, *rng.sample(range(200), 2)) for _ in range(1500)
    ]
    boilerplate_texts = [
        f"{generate_text(seed, 20)} {footer}" for seed in range(2, 1502)
    ]
    components_df = jaccard.near_duplicate_components(
        make_documents_df(spark, enumerate(near_duplicates + boilerplate_texts))
    )
    component_ids = [row.component_id for row in sorted(components_df.collect())]
    assert component_ids == [0] * 1500 + [*range(1500, 3000)]
    assert len(set(verified_pairs)) == len(verified_pairs) < 30 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *edge_case_rows(),
        (300, replace_words(generate_text(102, 60), 0)),
        (301, "A"),
        (302, ""),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "n", "first")
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = set(rows) - {(None, generate_text(102, 60)), (301, "A")}
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_empty_table_has_no_components(spark):
    assert (
        jaccard.near_duplicate_components(make_documents_df(spark, [])).collect() == []
    )

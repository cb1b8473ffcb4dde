import random
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.brute_force import benchmark_overlaps
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    read_input_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidegauge.llm import decontamination
from tidegauge.llm.decontamination import SeedSettings

BENCHMARK_ITEMS = [
    (1, generate_text(1, 40)),
    (2, generate_text(2, 13)),
    (3, generate_text(3, 8)),
    (4, generate_text(4, 3)),
    (5, None),
]


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("max_broadcast_seeds", [10_000, 80])
def test_overlaps_match_brute_force(spark, monkeypatch, max_broadcast_seeds):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 16)
    rng = random.Random(0)
    items = [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (None, generate_text(6, 15, "de"))]
    rows = []
    for doc_id in range(300):
        item_text = rng.choice([text for _, text in items if text])
        positions = [
            position
            for position in range(len(item_text.split()))
            if rng.random() < 0.17
        ]
        prefix, suffix = (
            generate_text(rng.random(), rng.choice([0, 1, 20])) for _ in range(2)
        )
        rows.append(
            (
                doc_id,
                f"{prefix} {replace_words(item_text, *positions).capitalize()}, {suffix}",
            )
        )
    rows += [rows[0], (None, BENCHMARK_ITEMS[1][1]), (400, None), (401, "")]
    settings = SeedSettings(max_broadcast_seeds=max_broadcast_seeds)
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), settings
    )
    expected = benchmark_overlaps(rows, items)
    assert_same_rows(
        ((row.document.doc_id, *row[1:]) for row in overlaps_df.collect()), expected
    )
    assert {row[3] for row in expected} == {0, 1, 2} and len(expected) < 250


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedSettings(masks=("1111111",))


def test_query_flags_verbatim_matches_with_few_false_positives(spark, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for _, text in read_input_rows(data_dir, "benchmark", ("item_id", "text"))
    ]
    texts = {doc_id: normalize(text) for doc_id, text in read_input_rows(data_dir)}
    verbatim_ids = {
        doc_id for doc_id in texts if any(item in texts[doc_id] for item in items)
    }
    result = decontamination.benchmark_contamination(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(texts)
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_edge_case_rows_are_flagged_or_dropped_individually(spark):
    contaminated_rows = [
        (100, f"{generate_text(7, 30_000)} {BENCHMARK_ITEMS[1][1]}"),
        (None, f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[0][1]}"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_rows() + contaminated_rows * 2),
        "item_id",
        "seed",
    )
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(spark, BENCHMARK_ITEMS), "source"
    )
    flagged_df = decontamination.flag_contaminated(docs, benchmark_df)
    assert flagged_df.count() == docs.count()
    contaminated_df = flagged_df.filter("contaminated").select(
        "doc_id", "n_items", "n_windows", "item_id"
    )
    assert_same_rows(contaminated_df.collect(), [(100, 1, 1, 2), (None, 2, 29, 1)] * 2)
    clean_df = decontamination.drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text").collect(), edge_case_rows())


def test_empty_tables_have_no_overlaps(spark):
    docs = make_documents_df(spark, BENCHMARK_ITEMS)
    assert decontamination.drop_contaminated(
        docs, make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
    assert decontamination.flag_contaminated(
        docs.limit(0), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()

import re
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import BPE_TOKENIZER_PATH, expected_pieces
from tidegauge.llm.memory import release_session_memory
from tidegauge.runtime import materialise

BENCHMARK_ITEM = generate_text(1000, 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_documents_df(spark, [(0, BENCHMARK_ITEM)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_applies_and_preserves_clean_documents(spark, folder):
    clean = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["en", "de"] * 10)
    ]
    clean += [
        (None, generate_text(30, 80), None),
        (31, generate_text(31, 20_000), "en"),
    ]
    no_language = [
        (40, None, "en"),
        (41, "", None),
        (42, "1 2 3", "de"),
        (43, "日本語の文", None),
    ]
    duplicates = [
        (50, clean[0][1], "en"),
        (51, replace_words(clean[1][1], 40), "de"),
        clean[2],
    ]
    contaminated = (
        60,
        f"{generate_text(60, 50)} {replace_words(BENCHMARK_ITEM, 9, 20)}",
        "en",
    )
    # The password is a dummy test value.
    secret = (70, f"{generate_text(70, 80)} password = made-up-1234", "en")
    docs_df = make_documents_df(
        spark, [*clean, *no_language, *duplicates, contaminated, secret]
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    docs_df = with_conflicting_columns(
        docs_df, "score", "lang_pred", "redacted", "contaminated"
    )

    def count_ids(df):
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialise(stage(spark, docs_df, folder), name)
        assert output_df.dtypes == docs_df.dtypes and not count_ids(
            output_df
        ) - count_ids(docs_df)
        dropped_ids.append(
            sorted((count_ids(docs_df) - count_ids(output_df)).elements())
        )
        docs_df = output_df
    assert dropped_ids == [[40, 41, 42, 43], [2, 50, 51], [60], []]
    redacted_row = docs_df.filter("doc_id = 70").first()
    assert redacted_row.text.endswith(
        "password = [REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert count_ids(
        packed_df.select(F.inline("pieces")).filter("piece = 0")
    ) == count_ids(docs_df)


def test_packed_sequences_contain_all_document_tokens(spark, folder):
    docs_df = make_documents_df(spark, edge_case_rows())
    sequences = corpus_pipeline.pack_sequences(spark, docs_df, folder).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    actual = []
    for row in sequences:
        *offsets, end = accumulate((piece.length for piece in row.pieces), initial=0)
        assert row.offsets == offsets and len(row.ids) == 4 * end <= 4 * 2048
        assert row.doc_ids == [piece.doc_id for piece in row.pieces]
        for piece, offset in zip(row.pieces, offsets):
            ids = row.ids[4 * offset :][: 4 * piece.length]
            assert (piece.offset, piece.ids_crc32) == (offset, zlib.crc32(ids))
            actual.append((*piece[:4], ids))
    assert_same_rows(
        actual, expected_pieces(edge_case_rows(), BPE_TOKENIZER_PATH, 2048)
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_every_stage_releases_memory_first(spark, folder, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "release_session_memory", Mock(side_effect=MemoryError)
    )
    for _, stage in corpus_pipeline.STAGES:
        with pytest.raises(MemoryError):
            stage(spark, None, folder)


def test_freed_off_heap_memory_is_returned_to_os(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100_000
    status_path = Path(spark._jvm.java.io.File("/proc/self/status").getCanonicalPath())

    def read_rss_mb():
        return int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1]) // 1000

    blocks = [platform.allocateMemory(block_size) for _ in range(2000)]
    for block in blocks:
        platform.copyMemory(None, blocks[0], None, block, block_size)
    # Live blocks fragment the heap, so libc can't return the freed blocks to the OS on its own.
    live_blocks = set(blocks[::20])
    for block in set(blocks) - live_blocks:
        platform.freeMemory(block)
    rss_before_mb = read_rss_mb()
    release_session_memory(spark)
    released_mb = rss_before_mb - read_rss_mb()
    for block in live_blocks:
        platform.freeMemory(block)
    assert released_mb > 100

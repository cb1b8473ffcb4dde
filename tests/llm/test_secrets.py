"""Tests for secret detection and redaction. All keys, tokens and passwords are dummy values."""

import hashlib
import random
import re
import string

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    read_input_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from tidegauge.llm import secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"PassWord token API_KEY apikey ſecret toKen = : ' \" AKIA ABCDEFGH2345 é 🙂 x".split(),
    *(" ", "\n", "0123456789ab", "hunter"),
]


def pattern_spans(text, group=2):
    assignments = re.finditer(f"(?ai){ASSIGNMENT_PATTERN}", text)
    matches = [
        *((m.start(group), 0, m.end(), len(m[2]) >= 6) for m in assignments),
        *(
            (m.start(), 1, m.end(), len(m[0]) >= 20)
            for m in re.finditer("AKIA[A-Z0-9]+", text)
        ),
        *(
            (m.start(), 2, m.end(), len(m[0]) >= 24)
            for m in re.finditer("[0-9a-f]+", text)
        ),
    ]
    return [
        (secrets.SECRET_KINDS[k], start, end)
        for start, k, end, is_long_enough in sorted(matches)
        if is_long_enough
    ]


def collect_secret_spans(spark, texts):
    rows = (
        secrets.find_secrets(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.secrets)) for row in rows]


def test_fixed_patterns_match_reference_regexes_on_random_input(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(500)]
    texts.append("token=token = abcdefgh")
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == list(map(pattern_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(secrets.PATTERNS)


def test_detects_random_keys_of_unknown_format(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    actual = collect_secret_spans(spark, [f"🙂 use demo_{key} today" for key in keys])
    assert actual.count([("random", 6, 43)]) >= 297


def test_ignores_digests_identifiers_and_words(spark):
    benign_texts = [
        "request 3F2504E0-4F89-11D3-9A0C-0305E82C3301 failed",
        "row 01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "D41D8CD98F00B204E9800998ECF8427E",
        'integrity="sha384-oqVuAfXRKap7fdgcCY5uykM6R9GqQ8KuxyZ"',
        "checksum: oqVuAfXRKap7fdgcCY5uykM6R9GqQ8K",
        "AbstractSingletonProxyFactoryBean getHTTPResponseBase64Code MAX_RETRY_COUNT_PER_HOST_2",
        "src/main/java/org/example/v2/Parser Donaudampfschifffahrtsgesellschaft "
        + "-" * 80,
    ]
    assert collect_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)


def test_very_long_key_yields_single_span(spark):
    assert collect_secret_spans(spark, ["Qxz" * 50_000 + "9q"]) == [
        [("random", 0, 150_002)]
    ]


def test_secret_scan_lists_and_hashes_spans(spark, data_dir):
    expected = []
    for doc_id, text in read_input_rows(data_dir):
        spans = pattern_spans(text, group=0)
        counts = (sum(span[0] == kind for span in spans) for kind in secrets.PATTERNS)
        listing = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(listing.encode()).hexdigest(), listing, 0)
        )
    assert_same_rows(secrets.secret_scan(spark, data_dir).collect(), expected)


def test_secret_scan_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f"🙂 Token = '{'ab12' * 6}'",
        f"api_key:AKIA{'X7' * 8}",
        "password = short",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    counts = [(0, 1, 0, 1), (1, 1, 1, 0), (2, 0, 0, 0), (3, 0, 0, 0)]
    listings = ["assign:2:35,hex:11:35", "assign:0:28,access:8:28", "", ""]
    expected = [
        (*row, hashlib.sha256(listing.encode()).hexdigest(), listing, 0)
        for row, listing in zip(counts, listings)
    ]
    assert_same_rows(secrets.secret_scan(spark, str(tmp_path)).collect(), expected)


def test_redaction_changes_only_secrets(spark):
    secret_row = (500, f"é token='{'ab12' * 8}' and AKIA{'X7' * 9}.")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*edge_case_rows(), secret_row]), "redacted", "secrets"
    )
    redacted_df = secrets.redact_secrets(docs_df, marker="#")
    assert redacted_df.columns == docs_df.columns
    expected = [
        (*row, "mine") for row in (*edge_case_rows(), (500, "é token='#' and #."))
    ]
    assert_same_rows(
        redacted_df.select("doc_id", "text", "redacted").collect(), expected
    )
    assert secrets.find_secrets(redacted_df).filter("size(secrets) <> 0").isEmpty()


def test_empty_input_returns_no_secrets(spark):
    assert secrets.find_secrets(make_documents_df(spark, [])).collect() == []

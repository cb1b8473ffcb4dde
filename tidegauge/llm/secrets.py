"""Secret detection using three fixed patterns, plus a token-efficiency test for other formats.

A BPE vocabulary has long tokens for character sequences found in natural text, but not for random
ones. English averages about four characters per token and a random key fewer than two, so this
ratio detects keys of any format. Digests and identifiers can also look random but are not secrets,
so they are filtered out before the test.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.documents import (
    nest_input_columns,
    read_corpus_table,
    unnest_input_columns,
    with_text_metrics,
)
from tidegauge.llm.vocabularies import cache_per_worker, load_tiktoken, vocabulary_path

Span = tuple[str, int, int]

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)

_NOT_SECRET = re.compile(
    r"""
      [0-9a-fA-F]{8} (?:-[0-9a-fA-F]{4}){3} -[0-9a-fA-F]{12}            # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                       # ULID
    | (?=.{32}$|.{40}$|.{56}$|.{64}$|.{96}$|.{128}$) [0-9a-fA-F]+       # MD5, SHA-1 or SHA-2
    | (?:md5|sha1|sha256|sha384|sha512)-.+                              # integrity attribute
    """,
    re.VERBOSE,
)
_DIGEST_LABEL = re.compile(
    r"(?i)\b(?:md5|sha-?\d+|checksum|digest|hash|etag|commit|integrity|uuid|guid)\W{1,4}$"
)
_LABEL_LOOKBEHIND_CHARS = 16
_SEPARATORS = re.compile(r"[+/_=-]+")
# An all-uppercase, all-lowercase or camel-case name with an optional numeric suffix.
_NAME_PART = re.compile(
    r"(?:[A-Z]+|[A-Z]?[a-z]*+(?:\d{0,3}[A-Z]{1,4}[a-z]{2,}+)*+[A-Z]{0,4})\d*"
)


@dataclass(frozen=True)
class SecretSettings:
    """Settings for secret detection.

    `vocabulary` is a tiktoken rank file and defaults to the byte-level one in TOKENIZER_DIR.
    An assignment's span covers only its value, or starts at its name if `whole_assignments` is set.
    """

    vocabulary: str | None = None
    min_length: int = 20
    max_chars_per_token: float = 2.0
    whole_assignments: bool = False

    @property
    def candidate_pattern(self) -> str:
        return rf"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"


def _find_pattern_spans(text: str, settings: SecretSettings) -> Iterator[Span]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                yield kind, match.start() if settings.whole_assignments else start, end


def _is_digest_or_identifier(match: re.Match) -> bool:
    preceding_text = match.string[
        max(0, match.start() - _LABEL_LOOKBEHIND_CHARS) : match.start()
    ]
    if _NOT_SECRET.fullmatch(match[0]) or _DIGEST_LABEL.search(preceding_text):
        return True
    return all(map(_NAME_PART.fullmatch, _SEPARATORS.split(match[0])))


def _find_secret_spans(
    text: str, encoding: tiktoken.Encoding, settings: SecretSettings
) -> list[Span]:
    spans = sorted(_find_pattern_spans(text, settings), key=lambda span: span[1])
    starts = [start for _, start, _ in spans]
    running_max_ends = [0, *accumulate((end for _, _, end in spans), max)]
    for match in re.finditer(settings.candidate_pattern, text):
        is_covered = (
            running_max_ends[bisect_right(starts, match.start())] >= match.end()
        )
        if is_covered or _is_digest_or_identifier(match):
            continue
        if len(match[0]) < settings.max_chars_per_token * len(
            encoding.encode_ordinary(match[0])
        ):
            spans.append((RANDOM_KIND, *match.span()))
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def _build_scanner(
    spark: SparkSession, settings: SecretSettings
) -> Callable[[pa.Array], Iterator[tuple[int, str, list[Span]]]]:
    """Return a function that yields (index, text, spans) for each text containing a secret."""
    path = settings.vocabulary or vocabulary_path("byte_bpe_50k.tiktoken")
    get_encoding = cache_per_worker(spark, load_tiktoken, path)
    patterns = [
        settings.candidate_pattern,
        *(pattern for pattern, _ in PATTERNS.values()),
    ]

    def scan(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        # Prefilter with Arrow's regex engine, which rules out most texts much faster than Python's.
        has_match = np.any(
            [pc.match_substring_regex(texts, pattern) for pattern in patterns], axis=0
        )
        for index in np.flatnonzero(has_match).tolist():
            text = texts[index].as_py().decode(errors="replace")
            if spans := _find_secret_spans(text, get_encoding(), settings):
                yield index, text, spans

    return scan


def find_secrets(
    docs: DataFrame, settings: SecretSettings = SecretSettings()
) -> DataFrame:
    """Add a `secrets` column with the (`kind`, `start`, `end`) of every secret in the full `text`.

    Positions are 0-based code point offsets with an exclusive end. By default, an assignment's span
    covers only its value. Spans are sorted by start, then by `SECRET_KINDS` order; spans of
    different kinds may overlap. Rows are scanned independently and all are preserved, including
    duplicates. A null or empty text has no spans. An existing `secrets` column is overwritten.
    """
    scan = _build_scanner(docs.sparkSession, settings)

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        spans_by_index = {index: spans for index, _, spans in scan(texts)}
        return {
            "secrets": [spans_by_index.get(index, []) for index in range(len(texts))]
        }

    schema = "secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    return with_text_metrics(docs, scan_batch, schema)


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], marker
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame,
    settings: SecretSettings = SecretSettings(),
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret detected by `find_secrets` with `marker`, merging overlapping spans.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    scan = _build_scanner(docs.sparkSession, settings)

    def redact_batch(texts: pa.Array) -> dict[str, list]:
        redacted_by_index = {
            index: _redact_spans(text, spans, marker)
            for index, text, spans in scan(texts)
        }
        return {
            "redacted": [redacted_by_index.get(index) for index in range(len(texts))]
        }

    redacted_df = with_text_metrics(
        nest_input_columns(docs, text=F.col("text")), redact_batch, "redacted STRING"
    )
    redacted_row = F.col("row").withField("text", F.coalesce("redacted", "text"))
    return unnest_input_columns(redacted_df.select(redacted_row.alias("row")))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document, with a SHA-256 digest of the fixed-pattern spans.

    A fixed-pattern span covers the whole match, so an assignment's span includes its name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_secrets(docs, SecretSettings(whole_assignments=True)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(_format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )

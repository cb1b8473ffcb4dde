"""Document quality filters based on tokeniser fertility.

Public vocabularies were trained on ordinary prose, so tokenisation statistics show how close a text
is to it. Noise has few characters per token, broken encodings and pictographs trigger byte
fallback, and boilerplate has few distinct tokens. Typical values vary by language and script, so
each has its own acceptance bands, derived from the quartiles of its documents in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.arrays import (
    GOLDEN_GAMMA,
    dense_ranks,
    expand_ranges,
    bounds_to_segment_ids,
    segment_sums,
    count_values,
)
from tidegauge.llm.documents import read_corpus_table, with_text_metrics
from tidegauge.llm.vocabularies import (
    TOKEN_IDS_TYPE,
    WordCache,
    cache_per_worker,
    decode_utf8,
    load_sentencepiece,
    load_tiktoken,
    vocabulary_path,
)
from tidegauge.llm.words import (
    TextBuffer,
    WordSpans,
    as_text_buffer,
    find_words,
    hash_ngrams,
    hash_spans,
)
from tidegauge.operators.skew import with_lookup
from tidegauge.runtime import materialise

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Supported Unicode scripts. Other letters, and texts with no letters, are classified as `Other`.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han "
    "Hangul Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Myanmar Sinhala Tamil "
    "Telugu Thai Tibetan"
).split()

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RATE_COLUMNS = (
    "chars_per_token",
    "chars_per_piece",
    "byte_fallback_share",
    "token_entropy",
)
_BANDED_COLUMNS = (
    "chars_per_token",
    "chars_per_piece",
    "byte_fallback_share",
    "relative_entropy",
)

# Entropy grows with text length up to about this many tokens, then levels off.
_ENTROPY_PLATEAU = 512


@dataclass(frozen=True)
class QualitySettings:
    """Base rule thresholds, vocabulary paths and acceptance band settings.

    `token_vocabulary` is a tiktoken rank file and `piece_vocabulary` a SentencePiece model with
    byte fallback; both default to files in TOKENIZER_DIR. A band extends `band_width` interquartile
    ranges from the median, and at least `min_reach`. A language with fewer than `min_documents`
    documents that pass the base rules falls back to the bands of its script.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    token_vocabulary: str | None = None
    piece_vocabulary: str | None = None
    band_width: float = 4.0
    min_reach: float = 0.1
    min_documents: int = 20


def _count_per_text(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, bounds))


def _count_duplicate_lines(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    newlines = np.flatnonzero(texts.data == ord("\n"))
    starts = np.sort(np.concatenate([texts.bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, texts.bounds[1:]]))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    text_ids = np.searchsorted(texts.bounds, starts, "right")
    _, first_indices = dense_ranks(text_ids, hash_spans(texts.data, starts, ends))
    return _count_per_text(np.delete(starts, first_indices), texts.bounds)


def _count_repeated_words(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    n_windows = np.maximum(np.diff(words.bounds) - REPEAT_WINDOW + 1, 0)
    starts = expand_ranges(words.bounds[:-1], n_windows)
    hashes = hash_ngrams(
        hash_spans(texts.data, words.starts, words.ends), starts, REPEAT_WINDOW
    )
    hashes += np.repeat(
        np.arange(len(n_windows), dtype=np.uint64) * GOLDEN_GAMMA, n_windows
    )
    ranks, _ = dense_ranks(hashes)
    repeated_starts = starts[np.bincount(ranks)[ranks] > 1]
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, words.bounds)


def _compute_base_counts(column: pa.Array) -> list[np.ndarray]:
    """Return one array of per-text counts for each column in `_COUNT_COLUMNS`."""
    texts = as_text_buffer(column)
    words = find_words(texts)
    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    continuation_bytes = _count_per_text(
        np.flatnonzero(texts.data >> 6 == 0b10), texts.bounds
    )
    is_symbol = np.any([texts.data == symbol for symbol in SYMBOLS], axis=0)
    return [
        np.diff(words.bounds),
        word_bytes - continuation_bytes,
        _count_per_text(np.flatnonzero(is_symbol), texts.bounds),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(texts, words),
    ]


def _compute_entropies(token_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    keys, counts = count_values(bounds_to_segment_ids(bounds) << 32 | token_ids)
    probs = counts / np.diff(bounds)[keys >> 32]
    return np.bincount(keys >> 32, probs * np.log2(1 / probs), len(bounds) - 1).astype(
        float
    )


def _make_script_detector() -> Callable[[str], str]:
    """Build a function that returns the script with the most letters in a text (first on ties)."""
    names = ["Other", *SCRIPTS]
    characters = "".join(map(chr, range(0x32400)))
    script_lookup = np.full(0x110000, len(names), np.uint8)
    for script_id, name in enumerate(
        ["L", *(f"Script={script}" for script in SCRIPTS)]
    ):
        for match in regex.finditer(rf"\p{{{name}}}+", characters):
            script_lookup[match.start() : match.end()] = script_id

    def detect_script(text: str) -> str:
        script_ids = script_lookup[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        return names[
            np.bincount(script_ids, minlength=len(names))[: len(names)].argmax()
        ]

    return detect_script


def _make_metrics_fn(
    ranks: bytes, piece_model: bytes
) -> Callable[[pa.Array], dict[str, object]]:
    encoding = load_tiktoken(ranks)
    sp_model = load_sentencepiece(piece_model)
    is_byte = np.array(
        [sp_model.is_byte(piece_id) for piece_id in range(len(sp_model))]
    )
    detect_script = _make_script_detector()
    cache = WordCache(
        lambda words: pa.array(
            [encoding.encode_ordinary(f" {word}") for word in words], TOKEN_IDS_TYPE
        ),
        lambda words: pa.array(sp_model.encode(words, num_threads=1), TOKEN_IDS_TYPE),
    )

    def compute_metrics(texts: pa.Array) -> dict[str, object]:
        counts = dict(zip(_COUNT_COLUMNS, _compute_base_counts(texts)))
        (token_ids, token_bounds), (piece_ids, piece_bounds) = cache.encode(texts)
        n_tokens = np.diff(token_bounds)
        n_pieces = np.maximum(np.diff(piece_bounds), 1)
        return counts | {
            "n_tokens": n_tokens,
            "script": [detect_script(text) for text in decode_utf8(texts)],
            "chars_per_token": counts["word_chars"] / np.maximum(n_tokens, 1),
            "chars_per_piece": counts["word_chars"] / n_pieces,
            "byte_fallback_share": segment_sums(is_byte[piece_ids], piece_bounds)
            / n_pieces,
            "token_entropy": _compute_entropies(token_ids, token_bounds),
        }

    return compute_metrics


def with_quality_metrics(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Add counts and fertility metrics for the full `text`. All are 0 if it has no words.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts words in five-word windows that occur more than once. Words are tokenised individually,
    so whitespace adds no tokens. `token_entropy` is in bits, and `relative_entropy` normalises it
    by the entropy attainable for a text of that length.
    """
    get_metrics_fn = cache_per_worker(
        docs.sparkSession,
        _make_metrics_fn,
        settings.token_vocabulary or vocabulary_path("byte_bpe_multi_50k.tiktoken"),
        settings.piece_vocabulary or vocabulary_path("piece_bpe_32k.model"),
    )
    fields = [f"{name} BIGINT" for name in (*_COUNT_COLUMNS, "n_tokens")]
    schema = ", ".join(
        [*fields, "script STRING", *(f"{name} DOUBLE" for name in _RATE_COLUMNS)]
    )
    metrics_df = with_text_metrics(docs, lambda texts: get_metrics_fn()(texts), schema)
    max_entropy = F.log2(
        F.least(F.greatest("n_tokens", F.lit(2)), F.lit(_ENTROPY_PLATEAU))
    )
    return metrics_df.withColumn(
        "relative_entropy", F.col("token_entropy") / max_entropy
    )


def _quartiles() -> Column:
    """Compute exact quartiles, rounding to three decimals first to bound the aggregation buffer."""
    values = {name: F.col(name) for name in _BANDED_COLUMNS} | {
        "log_tokens": F.log2("n_tokens")
    }
    return F.struct(
        *(
            F.percentile(F.round(values[name], 3), [0.25, 0.5, 0.75]).alias(name)
            for name in values
        )
    )


def _rejection_reason(quartiles: Column, settings: QualitySettings) -> Column:
    # A mean over fewer tokens has higher variance, so texts shorter than the median get wider bands.
    log_shortfall = F.greatest(
        quartiles["log_tokens"][1] - F.log2("n_tokens"), F.lit(0)
    )

    def deviation(name: str) -> Column:
        q1, median, q3 = (quartiles[name][i] for i in range(3))
        tolerance = F.greatest(
            settings.band_width * (q3 - q1), F.lit(settings.min_reach)
        )
        return F.try_divide(
            F.col(name) - median, tolerance * F.pow(2.0, log_shortfall / 2)
        )

    fertility = F.greatest(
        F.abs(deviation("chars_per_token")), F.abs(deviation("chars_per_piece"))
    )
    return (
        F.when(F.col("base_failed"), "base")
        .when(deviation("byte_fallback_share") > 1, "byte_fallback")
        .when(fertility > 1, "fertility")
        .when(deviation("relative_entropy") < -1, "entropy")
    )


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return `doc_id`, quality metrics, `base_failed`, `kept` and `rejected_by` for each input row.

    The base rules reject texts with too few words (including null and empty texts) or too many
    repeated words. The remaining texts, duplicates included, determine the bands and are kept if
    they fall within them (bounds inclusive). A null or missing `lang` falls back to the bands of
    the text's script. Other columns are ignored.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > settings.max_repeat_percent * F.col("n_words")
    derived_cols = {
        "base_failed": (F.col("n_words") < settings.min_words) | too_repetitive,
        "language": F.concat("script", F.lit("/"), "lang"),
        "serial": F.monotonically_increasing_id(),
    }
    metrics_df = with_quality_metrics(
        docs.select("doc_id", "text", lang.alias("lang")), settings
    )
    metrics_df = materialise(
        metrics_df.drop("text").withColumns(derived_cols), "measures"
    )

    passed_df = metrics_df.filter(~F.col("base_failed"))
    script_stats = passed_df.groupBy("script").agg(_quartiles().alias("of_script"))
    has_min_docs = F.count("*") >= settings.min_documents
    lang_stats = passed_df.groupBy("language").agg(
        F.when(has_min_docs, _quartiles()).alias("own")
    )
    joined_df = with_lookup(metrics_df, lang_stats, "language", spread_by="serial")
    joined_df = joined_df.join(F.broadcast(script_stats), "script", "left")
    reason = _rejection_reason(F.coalesce("own", "of_script"), settings)
    status_cols = (
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
    )
    return joined_df.select(
        "doc_id", *_COUNT_COLUMNS, *status_cols, "script", "n_tokens", *_RATE_COLUMNS
    )


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and its language's fertility bands."""
    return evaluate_quality(read_corpus_table(spark, data_dir))

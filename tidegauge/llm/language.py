"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in the
longest context in which it was seen, after an escape from each longer one. Escapes follow Moffat's
method C, and bytes ruled out by a longer context are excluded from the shorter ones. The statistics
are frozen after training, and a text is assigned the language with the shortest code length.

A byte's code length depends only on its n-gram: the byte and its context. Common n-grams make up
most of any text, so their code lengths are precomputed after training and the rest on demand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.arrays import (
    dense_ranks,
    expand_ranges,
    bounds_to_segment_ids,
    count_values,
)
from tidegauge.llm.documents import (
    SLICE_BYTES,
    in_fold,
    read_corpus_table,
    text_bytes,
    with_text_metrics,
)
from tidegauge.llm.memory import limit_arrow_batch_size, release_memory
from tidegauge.llm.words import as_text_buffer, iter_batch_slices

UNDETERMINED = "und"

# All byte values plus an end symbol, so an escape always has at least one symbol left.
ALPHABET_SIZE = 257

# Per-worker memory budget for the common n-gram cache, regardless of the number of languages.
COMMON_BYTES = 12 << 20

# Texts are scored in smaller slices to leave room for that cache.
_CODED_SLICE_BYTES = SLICE_BYTES // 3

# Maximum size of a common n-gram and its index entry, excluding its code lengths.
_INDEX_BYTES = 50

# One level of a context tree: sorted `grams` (a context and the next byte) with their `counts`, and
# sorted `contexts` with their `totals`, their number of distinct next bytes (`variety`), and the
# count of those bytes in the next shorter context, which is `excluded` after an escape.
TreeLevel = dict[str, np.ndarray]


@dataclass(frozen=True)
class LanguageSettings:
    """The maximum context length in bytes (`order`, at most 7) and the training limits.

    A language with more than `documents_per_language` labelled documents is trained on a
    deterministic random sample of that expected size. At most `max_leaves` highest-order n-grams
    are kept across all languages, which bounds the size of the broadcast model. They are ranked by
    relative frequency within their language, so common languages cannot crowd out a rare one.
    """

    order: int = 4
    documents_per_language: int = 4000
    max_leaves: int = 1_000_000
    max_languages: int = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A context tree per language, stored as levels from the longest context to the empty one.

    `common_lengths` holds each tree's precomputed `code_lengths` for `common_grams`.
    """

    order: int
    trees: dict[str, list[TreeLevel]]
    common_grams: pd.Index
    common_lengths: dict[str, np.ndarray]


def _extract_ngrams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte and the text bounds. Texts are left-padded with spaces."""
    data, bounds = as_text_buffer(column)
    lengths = np.diff(bounds)
    grams = data.astype(np.uint64)
    for lag in range(1, order + 1):
        lagged = np.roll(data, lag)
        lagged[expand_ranges(bounds[:-1], np.minimum(lengths, lag))] = ord(" ")
        grams |= lagged.astype(np.uint64) << 8 * lag
    return grams, bounds


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    group_ids, first_indices = dense_ranks(keys)
    return keys[first_indices], np.bincount(group_ids, counts), group_ids


def _build_context_tree(
    grams: np.ndarray, counts: np.ndarray, order: int
) -> list[TreeLevel]:
    levels = []
    grams, counts, _ = _sum_by_key(grams, counts)
    for depth in range(order, -1, -1):
        contexts, totals, context_ids = _sum_by_key(grams >> 8, counts)
        suffixes, suffix_counts, suffix_ids = _sum_by_key(
            grams & ((1 << 8 * depth) - 1), counts
        )
        level = {
            "grams": grams,
            "counts": counts,
            "contexts": contexts,
            "totals": totals,
            "variety": np.bincount(context_ids),
            "excluded": np.bincount(context_ids, suffix_counts[suffix_ids]),
        }
        levels.append(level)
        grams, counts = suffixes, suffix_counts
    return levels


def _select_common_ngrams(
    trees: dict[str, list[TreeLevel]], lang_stats: pa.Table
) -> np.ndarray:
    """Select the most frequent n-grams, weighting each `lang` by its `bytes` before sampling."""
    if not trees:
        return np.empty(0, np.uint64)
    bytes_by_lang = {row["lang"]: row["bytes"] for row in lang_stats.to_pylist()}
    leaves = {lang: tree[0] for lang, tree in trees.items()}
    scaled_counts = [
        level["counts"] / level["counts"].sum() * bytes_by_lang[lang]
        for lang, level in leaves.items()
    ]
    grams = np.concatenate([level["grams"] for level in leaves.values()])
    grams, expected_counts, _ = _sum_by_key(grams, np.concatenate(scaled_counts))
    capacity = COMMON_BYTES // (_INDEX_BYTES + 8 * len(trees))
    return grams[np.argsort(-expected_counts, kind="stable")[:capacity]]


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows that lack either.

    `doc_id` is used only for sampling. Duplicate rows are counted each time.
    """
    if not 0 <= settings.order <= 7:
        raise ValueError("the order must be between 0 and 7")
    labelled_df = docs.filter(F.isnotnull("lang") & (F.col("text") != ""))
    aggs = F.count("*").alias("count"), F.sum(F.octet_length("text")).alias("bytes")
    lang_stats = (
        labelled_df.groupBy("lang")
        .agg(*aggs)
        .limit(settings.max_languages + 1)
        .toArrow()
    )
    if len(lang_stats) > settings.max_languages:
        raise ValueError(
            f"the labels name more than {settings.max_languages} languages"
        )
    lang_stats_df = F.broadcast(docs.sparkSession.createDataFrame(lang_stats))
    joined_df = labelled_df.select("doc_id", "lang", "text").join(lang_stats_df, "lang")
    sample_bucket = F.pmod(F.xxhash64("doc_id"), F.col("count"))
    sample_df = joined_df.filter(sample_bucket < settings.documents_per_language)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for row_slice in iter_batch_slices(texts, SLICE_BYTES):
                    grams, counts = count_values(
                        _extract_ngrams(texts[row_slice], settings.order)[0]
                    )
                    columns = [
                        pa.repeat(lang, len(grams)),
                        grams.view(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = sample_df.select("lang", text_bytes().alias("text")).mapInArrow(
        count_ngrams, "lang STRING, gram BIGINT, n BIGINT"
    )
    totals = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .join(lang_stats_df, "lang")
    )
    sample_rate = F.least(settings.documents_per_language / F.col("count"), F.lit(1.0))
    frequencies = totals.select(
        "lang", "gram", "n", (F.col("n") / F.col("bytes") / sample_rate).alias("share")
    )
    leaves = (
        frequencies.orderBy(F.desc("share"), "gram", "lang")
        .limit(settings.max_leaves)
        .toArrow()
    )
    trees = {}
    for lang in sorted(leaves["lang"].unique().to_pylist()):
        lang_leaves = leaves.filter(pc.equal(leaves["lang"], lang))
        grams = lang_leaves["gram"].to_numpy().view(np.uint64)
        trees[lang] = _build_context_tree(
            grams, lang_leaves["n"].to_numpy(), settings.order
        )
    common_grams = _select_common_ngrams(trees, lang_stats)
    common_lengths = {
        lang: code_lengths(tree, common_grams) for lang, tree in trees.items()
    }
    return LanguageModel(settings.order, trees, pd.Index(common_grams), common_lengths)


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def code_lengths(tree: list[TreeLevel], grams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given its context."""
    probability = np.ones(len(grams))
    excluded_count = np.zeros(len(grams))
    excluded_bytes = np.zeros(len(grams))
    is_pending = np.ones(len(grams), bool)
    for depth, level in zip(range(len(tree) - 1, -1, -1), tree):
        rows = np.flatnonzero(is_pending)
        suffixes = grams[rows] & ((1 << 8 * (depth + 1)) - 1)
        nodes, has_context = _search_sorted_keys(level["contexts"], suffixes >> 8)
        rows = rows[has_context]
        nodes = nodes[has_context]
        leaves, is_coded = _search_sorted_keys(level["grams"], suffixes[has_context])
        # Escaping from a context whose bytes are all excluded costs zero bits.
        escapes = np.maximum(level["variety"][nodes] - excluded_bytes[rows], 1)
        denominator = level["totals"][nodes] - excluded_count[rows] + escapes
        probability[rows] *= (
            np.where(is_coded, level["counts"][leaves], escapes) / denominator
        )
        excluded_count[rows] = level["excluded"][nodes]
        excluded_bytes[rows] = level["variety"][nodes]
        is_pending[rows] = ~is_coded
    probability[is_pending] /= ALPHABET_SIZE - excluded_bytes[is_pending]
    return -np.log2(probability)


def _index_ngrams(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's index into the concatenated common and rare n-grams, and the rare ones."""
    grams, _ = _extract_ngrams(texts, model.order)
    indices = model.common_grams.get_indexer(grams)
    is_rare = indices < 0
    grams = grams[is_rare]
    ranks, first_indices = dense_ranks(grams)
    indices[is_rare] = len(model.common_grams) + ranks
    return indices, grams[first_indices]


def compute_text_bits(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return code lengths in bits by language (row) and text. An empty model gives one zero row."""
    indices, rare_grams = _index_ngrams(texts, model)
    text_ids = bounds_to_segment_ids(as_text_buffer(texts).bounds)
    bits = np.zeros((max(len(model.trees), 1), len(texts)))
    for i, (lang, tree) in enumerate(model.trees.items()):
        lengths = np.concatenate(
            [model.common_lengths[lang], code_lengths(tree, rare_grams)]
        )
        bits[i] = np.bincount(text_ids, lengths[indices], len(texts))
    return bits


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score`, and its code length in `bits_per_byte`.

    The prediction uses the full `text` and nothing else, and ties are broken alphabetically. Texts
    that are null or have no letters get `und`, with score 0 and null bits, as do all texts if the
    model is empty. All rows are preserved, and existing columns with those names are overwritten.
    """
    languages = np.array(list(model.trees) or [UNDETERMINED], object)
    # Broadcast a dict: pickle stores classes by reference, and executors may not have them installed.
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        bits = compute_text_bits(texts, LanguageModel(**model_broadcast.value))
        min_bits = bits.min(axis=0)
        return {
            "lang_pred": languages[bits.argmin(axis=0)],
            "score": 1 / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": min_bits
            / np.maximum(np.diff(as_text_buffer(texts).bounds), 1),
        }

    schema = "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
    is_classifiable = F.col("text").rlike(r"\p{L}") & F.lit(bool(model.trees))
    defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_byte": None}
    return with_text_metrics(docs, predict, schema, _CODED_SLICE_BYTES).withColumns(
        {
            name: F.when(is_classifiable, F.col(name)).otherwise(defaults[name])
            for name in defaults
        }
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    docs = docs.select("doc_id", in_fold(2, 4).alias("held_out"), "text", "lang")
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")

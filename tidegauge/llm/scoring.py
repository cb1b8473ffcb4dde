"""Language model scoring with a log-frequency Bloom filter (Talbot and Osborne, 2007).

An n-gram with count `c` has level `1 + floor(log2 c)` and is inserted once per level up to its
own. Probing successive levels until a probe fails recovers the level, which is never
underestimated. This takes about a dozen bits per n-gram and stores no words.

The filter has one segment per hash range, built and sized by the task that aggregates that range's
counts. It holds every n-gram and has the same false positive rate at any corpus size. Segments are
broadcast up to a size limit. Lookups in the remaining segments use a shuffle, with the same results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    dense_ranks,
    expand_ranges,
    mix64,
    bounds_to_segment_ids,
    count_values,
)
from tidegauge.llm.blocks import (
    LARGE_ROW_PARQUET_OPTIONS,
    LOCAL_SENDER,
    MESSAGE_SCHEMA,
    unpack_text_block,
    serialize_segments,
    parcel_table,
    map_by_target,
    get_num_ranges,
    pack_text_blocks,
    total_size,
    deserialize_payloads,
)
from tidegauge.llm.counting import (
    BYTES_PER_WORD,
    sum_counts_by_hash,
    count_hashes_per_block,
    count_hashes_in_corpus,
    hash_to_range,
)
from tidegauge.llm.documents import in_fold, read_corpus_table, text_bytes
from tidegauge.llm.words import hash_lowercase_words, hash_ngrams
from tidegauge.runtime import TempTables, materialise

MAX_LEVEL = 63

_EMPTY_SEGMENT = bytes(8)
_SEGMENT_SCHEMA = (
    f"{MESSAGE_SCHEMA}, size BIGINT, tokens BIGINT, vocabulary BIGINT, mass DOUBLE"
)
_SCORE_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
    "base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the n-gram order, Bloom filter precision, smoothing and broadcast size limit.

    Ten bits per entry give a false positive rate below 1%. A context seen `c` times is interpolated
    with the next lower order using the weight `context_weight * c / (c + context_prior)`.
    Unigrams use add-one smoothing.
    """

    order: int = 2
    bits_per_entry: int = 10
    context_weight: float = 0.4
    context_prior: float = 200.0
    max_broadcast_bytes: int = 1 << 27

    @property
    def probes(self) -> int:
        """The optimal number of 64-bit words to probe per entry, with two bits set in each."""
        return max(1, int(self.bits_per_entry * math.log(2) / 2))


class _Ngrams:
    """N-grams of a batch of texts. The end token is also prepended to each text as initial context."""

    def __init__(self, texts: pa.Array) -> None:
        word_hashes, bounds = hash_lowercase_words(texts)
        self.lengths = np.diff(bounds) + 2
        self.places = expand_ranges(0, self.lengths)
        self._tokens = np.insert(word_hashes, np.repeat(bounds, 2)[1:-1], GOLDEN_GAMMA)

    def ending_at(self, is_end: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-grams that end at tokens marked by `is_end`. Only unigram hashes are odd."""
        starts = np.flatnonzero(is_end & (self.places >= length - 1)) - length + 1
        return hash_ngrams(self._tokens, starts, length) << 1 | int(length == 1)

    def up_to(self, order: int, is_end: np.ndarray | bool = True) -> np.ndarray:
        return np.concatenate(
            [self.ending_at(is_end, length) for length in range(1, order + 1)]
        )

    def learned(self, batch: pa.RecordBatch) -> np.ndarray:
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        return (self.places > 0) & np.repeat(~held_out, self.lengths)


def _bloom_bit_positions(
    hashes: np.ndarray, level: int, num_words: np.ndarray | int, probes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices within a segment and the bit masks for each probe at `level`."""
    state = mix64(hashes + np.uint64(level))
    one = np.uint64(1)
    for _ in range(probes):
        state *= GOLDEN_GAMMA
        masks = one << (state >> 26 & 63) | one << (state >> 20 & 63)
        yield ((state >> 32) * num_words >> 32).view(np.int64), masks


def build_segment(
    hashes: np.ndarray, levels: np.ndarray, settings: ModelSettings
) -> np.ndarray:
    """Return the bytes of a Bloom filter with each hash inserted at levels 1 through its own."""
    words = np.zeros(8 + int(levels.sum()) * settings.bits_per_entry // 64, "<u8")
    for level in range(1, levels.max(initial=0) + 1):
        hashes = hashes[levels >= level]
        levels = levels[levels >= level]
        for word_indices, masks in _bloom_bit_positions(
            hashes, level, len(words), settings.probes
        ):
            np.bitwise_or.at(words, word_indices, masks)
    return words.view(np.uint8)


def probe_levels(
    data: np.ndarray,
    bounds: np.ndarray,
    segment_ids: np.ndarray,
    hashes: np.ndarray,
    probes: int,
) -> np.ndarray:
    """Look up each hash's level in its segment. Segment `i` is `data[bounds[i]:bounds[i + 1]]`."""
    words = data.view("<u8")
    segment_starts = bounds // 8
    sizes = np.diff(bounds).astype(np.uint64) // 8
    levels = np.zeros(len(hashes), np.int64)
    active = np.arange(len(hashes))
    for level in range(1, MAX_LEVEL + 1):
        active_segments = segment_ids[active]
        starts = segment_starts[active_segments]
        missing_bits = np.zeros(len(active), np.uint64)
        for word_indices, masks in _bloom_bit_positions(
            hashes[active], level, sizes[active_segments], probes
        ):
            missing_bits |= masks & ~words.take(starts + word_indices)
        active = active[missing_bits == 0]
        if not len(active):
            break
        levels[active] = level
    return levels


def _estimated_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the midpoint of each level's count range."""
    return np.where(levels > 0, 0.75 * np.exp2(levels) - 0.5, 0.0)


def _train_segment(
    number: int, _: list[int], payloads: list[bytes], settings: ModelSettings
) -> pa.Table:
    hashes, counts, _ = sum_counts_by_hash(*deserialize_payloads(payloads)[0])
    levels = np.frexp(counts)[1]
    is_unigram = hashes & 1 == 1
    data = build_segment(hashes.view(np.uint64), levels, settings).tobytes()
    segment = {
        "target": number,
        "sender": LOCAL_SENDER,
        "payload": data,
        "size": len(data),
        "tokens": int(counts[is_unigram].sum()),
        "vocabulary": int(is_unigram.sum()),
        "mass": float(_estimated_counts(levels[is_unigram]).sum()),
    }
    return pa.Table.from_pylist([segment])


def _select_broadcast_segments(
    segments_df: DataFrame, ranges: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the leading segments that fit in `max_bytes` and return the data and bounds."""
    sizes = np.full(ranges, len(_EMPTY_SEGMENT))
    size_table = segments_df.select("target", "size").toArrow()
    sizes[size_table["target"].to_numpy()] = size_table["size"].to_numpy()
    bounds = lengths_to_bounds(sizes)
    bounds = bounds[bounds <= max_bytes]
    data = np.zeros(bounds[-1], np.uint8)
    selected_df = segments_df.filter(F.col("target") < len(bounds) - 1).select(
        "target", "payload"
    )
    for segment_id, payload in selected_df.toLocalIterator():
        data[bounds[segment_id] : bounds[segment_id + 1]] = np.frombuffer(
            payload, np.uint8
        )
    return data, bounds


def _lookup_probe_levels(
    number: int, senders: list[int], payloads: list[bytes], ranges: int, probes: int
) -> pa.Table:
    """Look up levels for the requesting blocks. Replies sort after each block's token counts."""
    if senders[0] != LOCAL_SENDER:
        senders = [LOCAL_SENDER, *senders]
        payloads = [_EMPTY_SEGMENT, *payloads]
    data, ((hashes, _), bounds) = np.frombuffer(
        payloads[0], np.uint8
    ), deserialize_payloads(payloads[1:])
    segment_ids = np.zeros(len(hashes), np.int64)
    levels = probe_levels(
        data,
        lengths_to_bounds([len(data)]),
        segment_ids,
        hashes.view(np.uint64),
        probes,
    )
    replies = zip(senders[1:], serialize_segments(bounds, levels))
    return parcel_table((block, ranges + number, reply) for block, reply in replies)


def _interpolate_probabilities(
    positions: np.ndarray, counts: np.ndarray, total: float, settings: ModelSettings
) -> np.ndarray:
    """Interpolate probabilities from unigrams upward. `counts` is ordered as in `_Ngrams.up_to`."""
    lower_order_counts, counts = np.split(counts, [len(positions)])
    probability = (lower_order_counts + 1) / total
    for length in range(2, settings.order + 1):
        ends = np.flatnonzero(positions >= length - 1)
        ngram_counts, counts = np.split(counts, [len(ends)])
        # An n-gram can't be more frequent than its prefix or suffix; capping fixes many false positives.
        context_counts = lower_order_counts[ends - 1]
        ngram_counts = np.minimum(
            ngram_counts, np.minimum(context_counts, lower_order_counts[ends])
        )
        weight = settings.context_weight / (context_counts + settings.context_prior)
        probability[ends] = (
            weight * ngram_counts + (1 - weight * context_counts) * probability[ends]
        )
        lower_order_counts[ends] = ngram_counts
    return probability


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score the full `text` of every row.

    Tokens are the words with A-Z lowercased, followed by an end token. A null or empty text has
    only the end token. Returns one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known`
    (tokens seen in training), `train_tokens` (training set size), and two log10 probabilities:
    `score` under the model and `base_score` under exact unigram counts with add-one smoothing.
    Duplicate rows each count toward training. With no training rows, every score is 0. Other
    columns are ignored.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    input_df = docs.select(
        F.col("doc_id").cast("long"), is_held_out, text_bytes().alias("text")
    )

    def count_training_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _Ngrams(batch["text"])
        return count_values(ngrams.up_to(settings.order, ngrams.learned(batch)))

    def count_all_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return count_values(_Ngrams(batch["text"]).up_to(settings.order))

    def count_unigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _Ngrams(batch["text"])
        return sum_counts_by_hash(ngrams.up_to(1), ngrams.learned(batch))[:2]

    with TempTables(docs.sparkSession, "ngrams") as temp_tables:
        blocks_df = temp_tables.write(
            pack_text_blocks(input_df), **LARGE_ROW_PARQUET_OPTIONS
        )
        ranges = get_num_ranges(
            max(settings.order - 1, 1) * total_size(blocks_df) / BYTES_PER_WORD
        )
        train_fn = partial(_train_segment, settings=settings)
        segments_df = map_by_target(
            [count_hashes_per_block(blocks_df, count_training_ngrams, ranges)],
            train_fn,
            _SEGMENT_SCHEMA,
        )
        segments_df = temp_tables.write(segments_df, **LARGE_ROW_PARQUET_OPTIONS)
        totals = segments_df.selectExpr(
            "sum(tokens)", "sum(vocabulary)", "sum(mass)"
        ).first()
        reply_dfs = [
            temp_tables.write(
                count_hashes_in_corpus(blocks_df, count_unigrams, ranges),
                **LARGE_ROW_PARQUET_OPTIONS,
            )
        ]

        data, bounds = _select_broadcast_segments(
            segments_df, ranges, settings.max_broadcast_bytes
        )
        if len(bounds) <= ranges:
            is_remote = F.col("target") >= len(bounds) - 1
            sources = segments_df, count_hashes_per_block(
                blocks_df, count_all_ngrams, ranges
            )
            lookup_fn = partial(
                _lookup_probe_levels, ranges=ranges, probes=settings.probes
            )
            reply_dfs.append(
                map_by_target(
                    [source.filter(is_remote) for source in sources], lookup_fn
                )
            )
        broadcast_segments = docs.sparkSession.sparkContext.broadcast((data, bounds))
        model = _BroadcastModel(
            broadcast_segments, ranges, *(value or 0 for value in totals), settings
        )
        scores_df = materialise(
            map_by_target([blocks_df, *reply_dfs], model.score_block, _SCORE_SCHEMA),
            "scores",
        )
        broadcast_segments.destroy()
    return scores_df


@dataclass(frozen=True)
class _BroadcastModel:
    """Broadcast filter segments, with the exact (`tokens`) and estimated (`mass`) training token counts."""

    leading: Broadcast
    ranges: int
    tokens: int
    vocabulary: int
    mass: float
    settings: ModelSettings

    def score_block(self, _: int, __: list[int], payloads: list[bytes]) -> pa.Table:
        batch = unpack_text_block(payloads[0])
        ngrams = _Ngrams(batch["text"])
        hashes = ngrams.up_to(self.settings.order)
        ranks, first_indices = dense_ranks(hashes)
        distinct_hashes = hashes[first_indices]
        unigram_indices = np.cumsum(distinct_hashes & 1 == 1) - 1
        (replies,), _ = deserialize_payloads(payloads[1:])
        unigram_counts, remote_levels = np.split(replies, [unigram_indices[-1] + 1])

        local_hashes = distinct_hashes[: len(distinct_hashes) - len(remote_levels)]
        segment_ids = hash_to_range(local_hashes, self.ranges)
        local_levels = probe_levels(
            *self.leading.value, segment_ids, local_hashes, self.settings.probes
        )
        counts = _estimated_counts(np.concatenate([local_levels, remote_levels]))[ranks]
        smoothed_total = self.mass + self.vocabulary + 1
        probability = _interpolate_probabilities(
            ngrams.places, counts, smoothed_total, self.settings
        )
        exact_counts = unigram_counts[unigram_indices[ranks[: len(ngrams.places)]]]

        is_scored = ngrams.places > 0
        doc_indices = bounds_to_segment_ids(lengths_to_bounds(ngrams.lengths - 1))

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc_indices, values[is_scored])

        scores = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": ngrams.lengths - 1,
            "n_known": sum_per_doc(exact_counts > 0).astype(np.int64),
            "train_tokens": np.full(len(batch), self.tokens),
            "base_score": sum_per_doc(
                np.log10((exact_counts + 1) / (self.tokens + self.vocabulary + 1))
            ),
            "score": sum_per_doc(np.log10(probability)),
        }
        return pa.table(scores)


def bloom_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding one of seven folds out of training."""
    scores_df = score_documents(read_corpus_table(spark, data_dir), in_fold(2, 7))
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )

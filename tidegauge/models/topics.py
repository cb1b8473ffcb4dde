"""Topic modelling of the filtered reports, based on the headline words in their URLs.

The model is a mixture of unigrams (Nigam, McCallum, Thrun and Mitchell, 2000), fitted by batch
expectation-maximisation (EM) over all headlines. Words are hashed into a fixed number of
features, so the vocabulary needs no truncation and the model stays small enough to broadcast.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, read_table
from tidegauge.functions.dates import month_start
from tidegauge.functions.parsing import parse_day
from tidegauge.functions.text import distinct_words, is_article_url, url_path
from tidegauge.models.passes import sum_batch_statistics
from tidegauge.operators.filters import keep_reports
from tidegauge.operators.skew import top_n_per_group
from tidegauge.runtime import materialise, register_pickle_by_value
from tidegauge.settings import DEFAULT_FILTERS, FilterSettings

register_pickle_by_value(__name__)

NO_TOPIC = -1
NUM_TOP_WORDS = 8

NUM_HASH_FEATURES = 1 << 17

# Document frequency bounds: very rare and very common words don't help to identify a topic.
MIN_HEADLINES_PER_WORD = 3
MAX_HEADLINE_SHARE = 0.5

# EM is prone to local optima, so each iteration updates several random initialisations at once.
NUM_TRIALS = 8
MAX_ITERATIONS = 30
CONVERGENCE_TOLERANCE = 1e-3

_SMOOTHING = 0.1
_FIXED_POINT_SCALE = 1 << 16
_ESCAPE_OR_EXTENSION = r"%[0-9a-f]{2}|\.[a-z]{2,5}\z"


def _extract_headlines(reports: DataFrame, filters: FilterSettings) -> DataFrame:
    """Count reports per event month and headline (the `words` of the URL's last path segment).

    Stop words are removed, as are the words in the filter keywords, which only indicate location.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    stop_words += re.findall("[a-z]+", " ".join(filters.keywords).lower())
    url = F.col("source_url")
    segment = F.substring_index(F.rtrim(url_path(url), F.lit("/")), "/", -1)
    text = F.regexp_replace(F.lower(segment), _ESCAPE_OR_EXTENSION, " ")
    tokens = distinct_words(F.when(is_article_url(url), text).otherwise(""), 3)
    words = F.sort_array(
        F.array_except(tokens, F.split(F.lit(" ".join(stop_words)), " "))
    )
    articles = reports.groupBy("sqldate", url).count()
    by_headline = articles.groupBy(
        month_start(parse_day(F.col("sqldate"))), words.alias("words")
    )
    features = F.transform(
        "words", lambda word: F.pmod(F.xxhash64(word), F.lit(NUM_HASH_FEATURES))
    )
    return by_headline.agg(F.sum("count").alias("count")).withColumn(
        "features", features
    )


def _select_features(headlines: DataFrame) -> np.ndarray:
    def count_features(batch: pa.RecordBatch) -> np.ndarray:
        features = batch["features"].flatten().to_numpy()
        return np.append(np.bincount(features, minlength=NUM_HASH_FEATURES), len(batch))

    counts, total = np.split(
        sum_batch_statistics(
            headlines.select("features"), count_features, (NUM_HASH_FEATURES + 1,)
        ),
        [-1],
    )
    is_informative = (counts >= MIN_HEADLINES_PER_WORD) & (
        counts <= MAX_HEADLINE_SHARE * total
    )
    return np.flatnonzero(is_informative)


def _feature_occurrences(
    feature_lists: pa.Array, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return headline and model row indices for each in-vocabulary feature and headline prior."""
    features = feature_lists.flatten().to_numpy()
    all_doc_ids = np.arange(len(feature_lists))
    in_vocab = np.isin(features, vocab)
    doc_ids = np.repeat(all_doc_ids, feature_lists.value_lengths().to_numpy())[in_vocab]
    model_rows = np.searchsorted(vocab, features[in_vocab])
    return np.append(doc_ids, all_doc_ids), np.append(
        model_rows, np.full(len(feature_lists), len(vocab))
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert (row, trial, topic) counts to smoothed log probabilities, with the priors last."""
    word_counts = counts[:-1] + _SMOOTHING
    prior_counts = counts[-1:] + _SMOOTHING
    probs = word_counts / word_counts.sum(axis=0), prior_counts / prior_counts.sum(
        axis=2, keepdims=True
    )
    return np.log(np.vstack(probs))


def _e_step(
    model: np.ndarray, doc_ids: np.ndarray, model_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each headline's posteriors by trial and topic, and its log likelihood by trial."""
    log_joint = np.zeros((doc_ids[-1] + 1, *model.shape[1:]))
    np.add.at(log_joint, doc_ids, model[model_rows])
    log_likelihood = np.logaddexp.reduce(log_joint, axis=2, keepdims=True)
    return np.exp(log_joint - log_likelihood), log_likelihood


def _compute_expected_counts(
    headlines: DataFrame, vocab: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return the expected counts under a model, plus a last row of per-trial log likelihoods."""
    broadcast = headlines.sparkSession.sparkContext.broadcast((vocab, model))
    shape = (len(model) + 1, *model.shape[1:])

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        doc_ids, model_rows = _feature_occurrences(
            batch["features"], broadcast.value[0]
        )
        expected = _e_step(broadcast.value[1], doc_ids, model_rows)
        posteriors, log_likelihood = (
            np.rint(_FIXED_POINT_SCALE * values).astype(np.int64) for values in expected
        )
        counts = np.zeros(shape, np.int64)
        np.add.at(counts, model_rows, posteriors[doc_ids])
        counts[-1] = log_likelihood.sum(axis=0)
        return counts

    counts = (
        sum_batch_statistics(headlines.select("features"), compute_batch_stats, shape)
        / _FIXED_POINT_SCALE
    )
    broadcast.destroy()
    return counts


def _fit_topic_model(
    headlines: DataFrame, vocab: np.ndarray, topics: int, seed: int
) -> np.ndarray:
    """Run EM and return the model from the trial with the highest log likelihood."""
    counts = np.random.default_rng(seed).exponential(
        size=(len(vocab) + 1, NUM_TRIALS, topics)
    )
    counts[-1], log_likelihood = 1, np.full(NUM_TRIALS, -np.inf)
    for _ in range(MAX_ITERATIONS):
        stats = _compute_expected_counts(headlines, vocab, _log_probabilities(counts))
        counts = stats[:-1]
        gain = stats[-1, :, 0] - log_likelihood
        log_likelihood = stats[-1, :, 0]
        if (gain <= CONVERGENCE_TOLERANCE * np.abs(log_likelihood)).all():
            break
    return _log_probabilities(counts)[:, [log_likelihood.argmax()]]


def _top_words(doc_topics: DataFrame, topics: int) -> DataFrame:
    """Return each topic's most frequent words, among those for which it is the dominant topic."""
    weights = F.array(
        *(F.sum(F.round(F.col("parts")[i] * _FIXED_POINT_SCALE)) for i in range(topics))
    )
    by_word = doc_topics.select(F.explode("words").alias("word"), "parts").groupBy(
        "word"
    )
    word_topics = by_word.agg(weights.alias("weights")).selectExpr(
        "word",
        "array_max(weights) AS weight",
        "int(array_position(weights, array_max(weights)) - 1) AS topic_id",
        "aggregate(weights, 0D, (total, weight) -> total + weight) AS total",
    )
    distinctive = word_topics.filter(
        F.col("weight") > F.col("total") * min(0.9, 0.25 + 1 / topics)
    )
    order = [F.desc("weight"), "word"]
    ranked = top_n_per_group(
        distinctive,
        ["topic_id"],
        order,
        NUM_TOP_WORDS,
        amount=F.lit(1),
        spread_by="word",
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("row_no", "word")))["word"]
    return ranked.groupBy("topic_id").agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )


def monthly_topics(
    reports: DataFrame,
    topics: int = 4,
    filters: FilterSettings = DEFAULT_FILTERS,
    seed: int = 0,
) -> DataFrame:
    """Return the top words, report count and share of reports for each event month and topic.

    Headlines are deduplicated per month for training, so that one widely reported story can't
    dominate a topic. A headline's reports are then allocated to topics by posterior probability.
    Reports with no in-vocabulary word get `topic_id` -1, so each month sums to its report total.
    """
    headlines = materialise(_extract_headlines(reports, filters), "headlines")
    vocab = _select_features(headlines)
    model = reports.sparkSession.sparkContext.broadcast(
        _fit_topic_model(headlines, vocab, topics, seed)
    )

    def predict_topics(features: pa.Array) -> pa.Array:
        doc_ids, model_rows = _feature_occurrences(features, vocab)
        posteriors = _e_step(model.value, doc_ids, model_rows)[0].ravel()
        offsets = np.arange(len(features) + 1, dtype=np.int32) * topics
        return pa.ListArray.from_arrays(
            offsets, posteriors, mask=pa.array(np.bincount(doc_ids) == 1)
        )

    doc_topics = headlines.withColumn(
        "parts", F.arrow_udf(predict_topics, "ARRAY<DOUBLE>")("features")
    )
    doc_topics = materialise(doc_topics.drop("features"), "themes")
    monthly = (
        doc_topics.select(
            "month", "count", F.posexplode_outer("parts").alias("topic_id", "part")
        )
        .fillna({"topic_id": NO_TOPIC, "part": 1.0})
        .groupBy("month", "topic_id")
        .agg(F.sum(F.col("count") * F.col("part")).alias("reports"))
        .join(F.broadcast(_top_words(doc_topics, topics)), "topic_id", "left")
    )
    share = F.col("reports") / F.sum("reports").over(Window.partitionBy("month"))
    non_empty = monthly.filter("reports > 0")
    return non_empty.select(
        "month", "topic_id", "top_words", "reports", share.alias("share")
    )


def story_topics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit a topic model to the filtered reports and track each topic's monthly share."""
    return monthly_topics(keep_reports(read_table(spark, data_dir, "feed_reports")))

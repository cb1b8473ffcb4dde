"""Manual review workflow: sample reports, collect relevance labels and train on them.

Keyword filters miss some maritime disputes and also match inland places with the same names.
The labels identify these false negatives and false positives.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, read_table
from tidegauge.functions.dates import month_start
from tidegauge.functions.text import (
    contains_any,
    distinct_words,
    outlet_of,
    search_text,
    url_path,
)
from tidegauge.models.logistic import with_predicted_probability
from tidegauge.operators.filters import keep_reports, filter_keyword_candidates
from tidegauge.operators.skew import top_n_per_group
from tidegauge.quality.filters import build_keyword_table, find_keyword_matches
from tidegauge.runtime import materialise
from tidegauge.settings import DEFAULT_FILTERS, FilterSettings

FIRST_SCORED_DAY = date(2025, 7, 1)
NUM_HASH_FEATURES = 2**16


def draw_stratified_sample(
    reports: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a random sample stratified by file month and root code, with sampling weights.

    Reports are selected by a hash of their id, so the sample is deterministic for a given `seed`.
    """
    sampled = top_n_per_group(
        reports.select("row_seq", month_start("file_date"), "root_code", "source_url"),
        ["month", "root_code"],
        [F.xxhash64(F.lit(seed), "row_seq"), "row_seq"],
        per_stratum,
        amount=F.lit(1),
        spread_by="row_seq",
    )
    with_sizes = sampled.drop("row_no").withColumnRenamed("group_total", "stratum_rows")
    stratum_rows = F.col("stratum_rows")
    return with_sizes.withColumn(
        "weight", stratum_rows / F.least(stratum_rows, F.lit(per_stratum))
    )


def majority_labels(reviews: DataFrame) -> DataFrame:
    """Return the majority-vote `label` per `row_seq` from deduplicated reviews, dropping ties."""
    margin = F.sum(F.when(F.col("relevant"), 1).otherwise(-1)).alias("margin")
    votes = reviews.distinct().groupBy("row_seq").agg(margin)
    return votes.filter("margin <> 0").selectExpr("row_seq", "margin > 0 AS label")


def _with_features(reports: DataFrame) -> DataFrame:
    """Add hashed features from the place name, URL path and categorical fields."""
    categoricals = {
        "actor": F.col("a1_country"),
        "target": F.col("a2_country"),
        "pair": F.concat_ws("-", "a1_country", "a2_country"),
        "root": F.col("root_code"),
        "outlet": outlet_of(F.col("source_url")),
    }
    tags = F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in categoricals.items())
    )
    # Uppercase the place name so its tokens are distinct from the same words in a URL.
    place = F.upper("action_geo")
    text = F.concat_ws(" ", place, F.lower(url_path(F.col("source_url"))))
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(reports.withColumn("terms", F.concat(tags, words)))


def classify_relevance(
    feed: DataFrame, reviews: DataFrame, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on labelled reports filed before `first_scored_day`; score all reports from then on."""
    labels = majority_labels(reviews)
    is_scored = F.col("file_date") >= first_scored_day
    # Repartition: either period may span few files, and featurising costs far more than the scan.
    to_score = (
        feed.filter(is_scored).repartition("row_seq").join(labels, "row_seq", "left")
    )
    training = feed.filter(~is_scored).join(labels, "row_seq").repartition("row_seq")
    scored = with_predicted_probability(
        _with_features(to_score),
        _with_features(training.sortWithinPartitions("row_seq")),
        LogisticRegression(regParam=0.003, standardization=False, maxIter=20),
        "probability",
    )
    return scored.selectExpr(
        "row_seq", "label", "probability", "probability >= 0.5 AS predicted"
    )


def _log_odds(count_col: str, total: Column) -> Column:
    return F.log((F.col(count_col) + 0.5) / (total - F.col(count_col) + 0.5))


def rank_new_keywords(
    feed: DataFrame,
    reviews: DataFrame,
    filters: FilterSettings = DEFAULT_FILTERS,
    *,
    limit: int = 100,
    min_rows: int = 5,
) -> DataFrame:
    """Rank candidate keywords by log odds ratio and count the extra reports each would match."""
    labelled = feed.join(majority_labels(reviews), "row_seq")
    # Append an empty-string sentinel to every report, so that its counts give the totals.
    words = F.explode(F.array_append(distinct_words(search_text(), 4), "")).alias(
        "word"
    )
    counts = materialise(
        labelled.select("label", words)
        .groupBy("word")
        .agg(
            F.count_if("label").alias("relevant_rows"),
            F.count_if(~F.col("label")).alias("other_rows"),
        ),
        "word-counts",
    )
    totals = (
        counts.filter("word = ''")
        .select(F.struct("relevant_rows", "other_rows"))
        .scalar()
    )
    log_odds = [
        _log_odds(name, totals[name]) for name in ("relevant_rows", "other_rows")
    ]
    is_candidate = (
        (F.col("word") != "")
        & (F.col("relevant_rows") + F.col("other_rows") >= min_rows)
        & ~contains_any(F.col("word"), filters.keywords)
    )
    candidates = counts.filter(is_candidate).withColumn(
        "log_odds", log_odds[0] - log_odds[1]
    )
    top_words = candidates.orderBy(F.desc("log_odds"), "word").limit(limit)

    extra_counts = (
        filter_keyword_candidates(feed, filters)
        .filter(~contains_any(F.col("text"), filters.keywords))
        .withColumn("word", F.explode(top_words.agg(F.collect_list("word")).scalar()))
        .filter(F.contains("text", "word"))
        .groupBy("word")
        .agg(F.count("*").alias("extra_reports"))
    )
    return top_words.join(F.broadcast(extra_counts), "word", "left").fillna(
        {"extra_reports": 0}
    )


def evaluate_keywords(
    feed: DataFrame, reviews: DataFrame, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Compute each keyword's precision over its labelled matches.

    The `sole_` columns cover reports that match no other keyword and would be dropped without it.
    """
    label = F.col("label")
    is_sole = F.col("is_sole_keyword")
    matches = find_keyword_matches(
        feed.join(majority_labels(reviews), "row_seq"), filters
    )
    with_all_keywords = matches.select("keyword", label, is_sole).unionByName(
        build_keyword_table(feed.sparkSession, filters), allowMissingColumns=True
    )
    return with_all_keywords.groupBy("keyword").agg(
        F.count(label).alias("labelled"),
        F.avg(label.cast("int")).alias("relevant_share"),
        F.count_if(is_sole).alias("sole_labelled"),
        F.avg(F.when(is_sole, label.cast("int"))).alias("sole_relevant_share"),
    )


def review_sample(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Draw a reproducible stratified sample of filtered reports for manual coding review."""
    return draw_stratified_sample(
        keep_reports(read_table(spark, data_dir, "feed_reports"))
    )


def relevance_classifier(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Train on the manual labels to predict which reports are about a maritime dispute."""
    return classify_relevance(
        read_table(spark, data_dir, "feed_reports"),
        read_table(spark, data_dir, "relevance_labels"),
    )


def suggest_keywords(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Suggest new filter keywords, with the number of extra reports each would match."""
    return rank_new_keywords(
        read_table(spark, data_dir, "feed_reports"),
        read_table(spark, data_dir, "relevance_labels"),
    )


def keyword_precision(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how often each current keyword's matches are about a maritime dispute."""
    return evaluate_keywords(
        read_table(spark, data_dir, "feed_reports"),
        read_table(spark, data_dir, "relevance_labels"),
    )

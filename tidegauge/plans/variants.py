"""Index variants for alternative event groupings, time windows and counting methods."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History, read_table
from tidegauge.frames import with_pushdown_barrier
from tidegauge.functions.text import contains_any, search_text
from tidegauge.operators.events import (
    COUNTRY_PAIR,
    score_events,
    with_country_pair,
    filter_worldwide_reports,
)
from tidegauge.operators.index import build_series_indices, with_index_value, with_rates
from tidegauge.operators.ledger import monthly_feed_volume
from tidegauge.operators.profiles import PROFILE_SERIES, score_profile_events
from tidegauge.settings import DEFAULT_INDEX, IndexSettings
from tidegauge.vocabulary import AREA_KEYWORDS

# Worldwide indices need a later base year: they read the feed, which starts later than the store.
WORLDWIDE_INDEX = replace(DEFAULT_INDEX, base_year=2024)


def with_sea_area(events: DataFrame) -> DataFrame:
    """Explode each event into one row per `area` matched by its place name or URL."""
    text = F.col("text")
    area_matches = (
        F.when(contains_any(text, keywords), area)
        for area, keywords in AREA_KEYWORDS.items()
    )
    events_with_text = with_pushdown_barrier(events, text=search_text())
    exploded = events_with_text.withColumn("area", F.explode(F.array(*area_matches)))
    return exploded.filter("area IS NOT NULL").drop("text")


def build_profile_indices(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build an index per watch profile, using its own filters, severities and base year."""
    events = score_profile_events(feed, profiles)
    volume = monthly_feed_volume(feed)
    indices = build_series_indices(
        events, volume, PROFILE_SERIES, base_year=F.col("base_year")
    )
    return indices.drop("base_year")


def build_pair_indices(
    feed: DataFrame, settings: IndexSettings = WORLDWIDE_INDEX
) -> DataFrame:
    """Build an index per unordered country pair, regardless of event location."""
    events = with_country_pair(score_events(filter_worldwide_reports(feed), settings))
    return build_series_indices(
        events, monthly_feed_volume(feed), COUNTRY_PAIR, settings
    )


def build_rolling_index(
    events: DataFrame,
    daily_volume: DataFrame,
    window_days: int = 30,
    settings: IndexSettings = DEFAULT_INDEX,
) -> DataFrame:
    """Build the index over the trailing `window_days` calendar days for each day with volume."""
    daily_events = events.groupBy(F.col("event_date").alias("day")).agg(
        F.count("*").alias("events"),
        F.sum("severity").alias("severity"),
        F.sum("goldstein").alias("goldstein"),
    )
    daily_metrics = daily_events.unionByName(
        daily_volume, allowMissingColumns=True
    ).fillna(0)
    window = Window.orderBy(F.unix_date("day")).rangeBetween(1 - window_days, 0)
    event_count = F.sum("events").over(window)
    rolling_totals = daily_metrics.select(
        "day",
        "volume",
        event_count.alias("conflict_events"),
        F.sum("severity").over(window).alias("weighted_events"),
        F.try_divide(F.sum("goldstein").over(window), event_count).alias(
            "avg_goldstein"
        ),
        F.sum("volume").over(window).alias("feed_total"),
    )
    rates = with_rates(rolling_totals.filter("volume > 0"))
    return with_index_value(
        rates, F.year("day") == settings.base_year, settings
    ).selectExpr(
        "day AS window_end",
        "conflict_events AS events",
        "feed_total AS volume",
        "idx_count",
        "idx_weighted",
        "idx_goldstein",
        "index_value",
    )


def counterpart_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a separate monthly index for each counterpart country."""
    history = History(spark, data_dir)
    return build_series_indices(
        history.events(), history.monthly_volume(), ["counterpart"]
    )


def sea_area_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a separate monthly index for each monitored sea area."""
    history = History(spark, data_dir)
    return build_series_indices(
        with_sea_area(history.events()), history.monthly_volume(), ["area"]
    )


def watch_profile_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a monthly index from the feed for each user's watch profile."""
    return build_profile_indices(
        read_table(spark, data_dir, "feed_reports"),
        read_table(spark, data_dir, "watch_profiles"),
    )


def all_pairs_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the monthly index for every pair of countries in the feed."""
    return build_pair_indices(read_table(spark, data_dir, "feed_reports"))


def rolling_daily_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a daily index over a rolling 30-day window, available before month end."""
    history = History(spark, data_dir)
    return build_rolling_index(history.events(), history.daily_volume())

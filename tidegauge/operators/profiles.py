"""Apply many users' filter settings to the feed in one scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.frames import with_pushdown_barrier
from tidegauge.functions.text import search_text
from tidegauge.operators.events import (
    FEED_ORDER,
    filter_valid_events,
    merge_into_events,
    parse_measures,
)
from tidegauge.operators.filters import report_lag
from tidegauge.settings import DEFAULT_INDEX

PROFILE_SERIES = ("profile_id", "base_year")


def _build_profile_rules(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and watched root code, with that code's severity."""
    exploded = profiles.withColumn(
        "root_code", F.explode(F.array_distinct("root_codes"))
    )
    overrides = F.filter(
        "severities", lambda entry: entry["root_code"] == F.col("root_code")
    )
    severity = F.coalesce(
        F.get(overrides, 0)["severity"], F.lit(DEFAULT_INDEX.default_severity)
    )
    keywords = F.transform(
        "keywords",
        lambda word: F.struct(word.alias("typed"), F.lower(word).alias("lower")),
    )
    rules = exploded.withColumns({"severity": severity, "keywords": keywords})
    return rules.drop("root_codes", "severities")


def _first_matching_keyword() -> Column:
    """Return the first of `keywords` found in `text`, short-circuiting after a match."""

    def keep_first_match(acc: Column, keyword: Column) -> Column:
        return F.coalesce(
            acc, F.when(F.contains("text", keyword["lower"]), keyword["typed"])
        )

    return F.aggregate("keywords", F.lit(None).cast("string"), keep_first_match)


def match_profiles(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per report and profile whose four filters it passes. Supports streaming.

    A report is joined only to the profiles that watch one of its actors and its root code, so most
    never reach the keyword filter. Spark broadcasts the profiles as long as they are small enough.

    Adds `profile_id`, the profile's `base_year` and `severity`, `lag_days`, and `keyword`, the
    first of the profile's keywords that matches.
    """
    either_actor = F.explode(
        F.array("a1_country", F.nullif("a2_country", "a1_country"))
    )
    candidates = reports.withColumn("focal", either_actor).join(
        _build_profile_rules(profiles), ["focal", "root_code"]
    )
    pair_matches = candidates.filter(
        "array_contains(counterparts, a1_country) OR array_contains(counterparts, a2_country)"
    )
    timely = with_pushdown_barrier(
        pair_matches, lag_days=report_lag(), text=search_text()
    ).filter("lag_days BETWEEN 0 AND max_lag_days")
    return (
        with_pushdown_barrier(timely, keyword=_first_matching_keyword())
        .filter("keyword IS NOT NULL")
        .select(
            *reports.columns,
            "profile_id",
            "base_year",
            "severity",
            "lag_days",
            "keyword",
        )
    )


def score_profile_events(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the dated, scored events for each profile, using that profile's severities."""
    events = merge_into_events(
        parse_measures(match_profiles(feed, profiles)),
        within=PROFILE_SERIES,
        extra=[F.min_by("severity", F.struct(*FEED_ORDER)).alias("severity")],
    )
    return filter_valid_events(events)

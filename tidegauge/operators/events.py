"""Deduplicate reports into events, so that an incident covered by many outlets counts once.

Merging is a plain aggregation, so partial aggregation reduces a heavily reported incident to one
row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.frames import with_pushdown_barrier
from tidegauge.functions.parsing import (
    finite_or_null,
    parse_day,
    parse_mentions,
    parse_number,
)
from tidegauge.operators.filters import (
    is_between_countries,
    is_hostile,
    filter_timely_reports,
)
from tidegauge.schemas import EVENT_KEY
from tidegauge.settings import (
    DEFAULT_FILTERS,
    DEFAULT_INDEX,
    FilterSettings,
    IndexSettings,
)

FEED_ORDER = ("file_date", "row_seq")
COUNTRY_PAIR = ("country_a", "country_b")


def event_key() -> Column:
    """Return the event key as a struct, so that comparisons of its fields are null-safe."""
    return F.struct(*EVENT_KEY)


def event_month() -> Column:
    """Return a report's event month as yyyyMM, or `undated` if the event date is invalid."""
    sqldate = F.col("sqldate")
    return F.when(parse_day(sqldate).isNotNull(), sqldate.substr(1, 6)).otherwise(
        "undated"
    )


def parse_measures(reports: DataFrame) -> DataFrame:
    """Parse the Goldstein score and mention count from strings into numbers."""
    return reports.withColumns(
        {
            "goldstein": parse_number(F.col("goldstein")),
            "num_mentions": parse_mentions(F.col("num_mentions")),
        }
    )


def merge_into_events(
    reports: DataFrame,
    *,
    order: Sequence[str] = FEED_ORDER,
    within: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate reports with numeric measures into one row per event key.

    An event has the mean of its valid scores and the sum of its mentions. Each descriptive column
    takes its first non-null value in `order`, so the result doesn't depend on partitioning.
    `within` adds grouping columns, and `extra` adds aggregates.
    """
    sort_keys = ", ".join(order)

    def first_non_null(name: str) -> Column:
        candidate = f"if({name} IS NULL, NULL, struct({sort_keys}, {name} AS value))"
        return F.expr(f"min({candidate}).value AS {name}")

    return reports.groupBy(*within, *EVENT_KEY).agg(
        first_non_null("root_code"),
        F.avg(finite_or_null(F.col("goldstein"))).alias("goldstein"),
        F.sum(F.coalesce("num_mentions", F.lit(1))).alias("num_mentions"),
        *map(first_non_null, ("action_lat", "action_long", "source_url", "file_date")),
        F.count("*").alias("reports"),
        *extra,
    )


def severity_for_code(
    root_code: Column, settings: IndexSettings = DEFAULT_INDEX
) -> Column:
    cases = (
        F.when(root_code == code, float(severity))
        for code, severity in settings.severities.items()
    )
    return F.coalesce(*cases, F.lit(float(settings.default_severity)))


def counterpart_of(focal: str = DEFAULT_FILTERS.focal) -> Column:
    """Return the other actor in an event involving the focal country."""
    actor = F.col("a1_country")
    return F.when(actor == focal, F.col("a2_country")).otherwise(actor)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Add `event_date` and drop events lacking a valid date or a score, which no metric counts."""
    dated = with_pushdown_barrier(events, event_date=parse_day(F.col("sqldate")))
    return dated.filter("event_date IS NOT NULL AND goldstein IS NOT NULL")


def score_events(
    reports: DataFrame,
    settings: IndexSettings = DEFAULT_INDEX,
    *,
    focal: str = DEFAULT_FILTERS.focal,
    order: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Build the deduplicated, dated, severity-weighted events used by the index and all analyses.

    An event's `event_id` is the lowest `row_seq` among its reports.
    """
    merged = merge_into_events(
        reports, order=order, extra=[F.min("row_seq").alias("event_id")]
    )
    return filter_valid_events(merged).select(
        "event_id",
        "event_date",
        "a1_country",
        "a2_country",
        counterpart_of(focal).alias("counterpart"),
        "event_code",
        "action_geo",
        "root_code",
        severity_for_code(F.col("root_code"), settings).alias("severity"),
        "goldstein",
        "num_mentions",
        "reports",
        "action_lat",
        "action_long",
        "source_url",
        "file_date",
    )


def with_country_pair(df: DataFrame) -> DataFrame:
    """Add the two actors in alphabetical order, so that both directions share one pair."""
    return df.withColumns(
        {
            "country_a": F.least("a1_country", "a2_country"),
            "country_b": F.greatest("a1_country", "a2_country"),
        }
    )


def filter_worldwide_reports(
    feed: DataFrame, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Return hostile, timely reports between any two countries anywhere, with numeric measures."""
    hostile = feed.filter(is_hostile(filters) & is_between_countries())
    return parse_measures(filter_timely_reports(hostile, filters))

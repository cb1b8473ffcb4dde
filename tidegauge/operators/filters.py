"""The four ingest filters: hostile root code, watched country pair, keyword and reporting lag.

The first two are cheap and are pushed down to the Parquet scan, so most rows skip the other two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.frames import with_pushdown_barrier
from tidegauge.functions.parsing import is_country_code, parse_day
from tidegauge.functions.text import contains_any, search_text
from tidegauge.settings import DEFAULT_FILTERS, FilterSettings

FILTER_STAGES = ("hostile", "pair", "keyword", "lag")


def is_hostile(filters: FilterSettings = DEFAULT_FILTERS) -> Column:
    return F.col("root_code").isin(*filters.root_codes)


def is_watched_pair(filters: FilterSettings = DEFAULT_FILTERS) -> Column:
    """Check that either actor is the focal country and either is a counterpart."""
    actor = F.col("a1_country")
    target = F.col("a2_country")
    has_focal = (actor == filters.focal) | (target == filters.focal)
    return has_focal & (
        actor.isin(*filters.counterparts) | target.isin(*filters.counterparts)
    )


def is_between_countries() -> Column:
    """Check that the two actors have different, well-formed country codes, watched or not."""
    actor = F.col("a1_country")
    target = F.col("a2_country")
    return (actor != target) & is_country_code(actor) & is_country_code(target)


def report_lag() -> Column:
    """Return the days from event date to file date, or null if the event date is invalid."""
    return F.datediff("file_date", parse_day(F.col("sqldate")))


def filter_timely_reports(
    reports: DataFrame, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Drop reports that exceed the maximum lag or have a future event date.

    Lag is measured against the report's own file date, so late-arriving files still count.
    """
    with_lag = with_pushdown_barrier(reports, lag_days=report_lag())
    return with_lag.filter(F.col("lag_days").between(0, filters.max_lag_days)).drop(
        "lag_days"
    )


def filter_keyword_candidates(
    reports: DataFrame, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Apply every filter except the keyword filter, and add the `text` column that it searches."""
    candidates = reports.filter(is_hostile(filters) & is_watched_pair(filters))
    return with_pushdown_barrier(
        filter_timely_reports(candidates, filters), text=search_text()
    )


def keep_reports(
    reports: DataFrame, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Return the reports that pass all four filters, unchanged. Supports batch and streaming."""
    has_keyword = contains_any(F.col("text"), filters.keywords)
    return filter_keyword_candidates(reports, filters).filter(has_keyword).drop("text")


def with_filter_progress(
    reports: DataFrame, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Add `tests_passed`, the number of filter stages each row passes before its first failure.

    No rows are dropped. Query the result with `passes_filters_through`.
    """
    hostile, text = is_hostile(filters), F.col("text")
    needs_search = hostile & is_watched_pair(filters)
    with_text = with_pushdown_barrier(reports, text=F.when(needs_search, search_text()))
    predicates = (
        hostile,
        text.isNotNull(),
        contains_any(text, filters.keywords),
        report_lag().between(0, filters.max_lag_days),
    )
    stages_passed = F.lit(len(predicates))
    for stage_index, predicate in reversed(list(enumerate(predicates))):
        stages_passed = F.when(predicate, stages_passed).otherwise(stage_index)
    return with_text.withColumn("tests_passed", stages_passed).drop("text")


def passes_filters_through(last_stage: str = FILTER_STAGES[-1]) -> Column:
    """Check that a `with_filter_progress` row passes all filters up to `last_stage` inclusive."""
    return F.col("tests_passed") > FILTER_STAGES.index(last_stage)

"""Batch jobs that update the report store, the ledger and the published index.

Initial backfills, daily updates and resumed runs all use `run_update`, which reads only the days
missing from the ledger.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.dataset import (
    DataDir,
    History,
    create_state_from_history,
    create_empty_state,
    read_table,
)
from tidegauge.functions.dates import is_in_days
from tidegauge.operators.calendar import calendar_days, collect_days
from tidegauge.operators.index import (
    THRESHOLD_COLUMNS,
    category_thresholds,
    normalise,
    roll_up,
)
from tidegauge.operators.ledger import (
    OK,
    classify_days,
    monthly_volume,
    find_pending_days,
    select_recordable_entries,
)
from tidegauge.operators.totals import build_index_from_totals
from tidegauge.settings import (
    DEFAULT_FILTERS,
    DEFAULT_INDEX,
    DEFAULT_SETTINGS,
    FilterSettings,
    IndexSettings,
    RunWindow,
    Settings,
)
from tidegauge.sources.feeds import ArchiveFeed, Feed, LineFeed, ReportFeed
from tidegauge.sources.state import StateFolder

log = logging.getLogger(__name__)

DAYS_PER_COMMIT = 200

# Run windows used by the named queries. The jobs themselves accept any window.
DAILY_RUN = RunWindow(run_date=date(2024, 2, 12))
HALF_YEAR_RUN = RunWindow(run_date=date(2024, 7, 1))
BACKFILL_RUN = RunWindow(run_date=date(2026, 1, 1))

# Default filters for `refilter_history`: include mass violence, keep only regional counterparts,
# also match keywords in URL slugs, and lower the maximum report lag.
REVISED_FILTERS = replace(
    DEFAULT_FILTERS,
    root_codes=(*DEFAULT_FILTERS.root_codes, "20"),
    counterparts=tuple(
        country for country in DEFAULT_FILTERS.counterparts if country != "USA"
    ),
    keywords=(
        *DEFAULT_FILTERS.keywords,
        *(keyword.replace(" ", "-") for keyword in DEFAULT_FILTERS.keywords),
    ),
    max_lag_days=30,
)


@dataclass(frozen=True)
class Progress:
    """Progress of a run. `stopped_at` is the first day whose file is not yet available."""

    days_pending: int
    days_recorded: int
    stopped_at: date | None


class IncompleteHistory(Exception):
    """Raised when reprocessing history would drop previously ingested days."""


class _IngestBatch(NamedTuple):
    """The reports and ledger entries from a batch of days that are ready to commit."""

    reports: DataFrame
    entries: DataFrame
    days_recorded: int
    stopped_at: date | None


@contextmanager
def _open_ingest_batch(
    spark: SparkSession,
    feed: Feed,
    days: Sequence[date],
    window: RunWindow,
    filters: FilterSettings,
) -> Iterator[_IngestBatch]:
    requested_days = calendar_days(spark, window.start, window.last_day).filter(
        is_in_days("file_date", days)
    )
    with feed.open(days, filters) as delivery:
        statuses = classify_days(requested_days, delivery.receipts, window).toArrow()
        deferred_days = [
            day["file_date"] for day in statuses.to_pylist() if not day["recorded"]
        ]
        yield _IngestBatch(
            reports=delivery.kept_reports.filter(
                ~is_in_days("file_date", deferred_days)
            ),
            entries=select_recordable_entries(spark.createDataFrame(statuses)),
            days_recorded=len(days) - len(deferred_days),
            stopped_at=min(deferred_days, default=None),
        )


def ingest_pending(
    feed: Feed,
    state: StateFolder,
    window: RunWindow,
    filters: FilterSettings = DEFAULT_FILTERS,
    *,
    days_per_save: int | None = DAYS_PER_COMMIT,
    max_saves: int | None = None,
) -> Progress:
    """Ingest the window's pending days in date order, stopping at the first not yet published.

    Progress is committed every `days_per_save` days, or only at the end if that is None.
    `max_saves` limits the number of commits, so a large backlog can be split across short runs.
    """
    pending_days = collect_days(find_pending_days(state.ledger(), window))
    batch_size = days_per_save or max(len(pending_days), 1)
    day_batches = [
        pending_days[start : start + batch_size]
        for start in range(0, len(pending_days), batch_size)
    ]
    days_recorded, stopped_at = 0, None
    for days in day_batches[:max_saves]:
        with _open_ingest_batch(state.spark, feed, days, window, filters) as batch:
            if batch.days_recorded:
                state.add(batch.reports, batch.entries)
        days_recorded += batch.days_recorded
        log.info("Recorded %d of %d pending days.", days_recorded, len(pending_days))
        if stopped_at := batch.stopped_at:
            log.info("Waiting for the file of %s.", stopped_at)
            break
    return Progress(len(pending_days), days_recorded, stopped_at)


def publish_index(state: StateFolder, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Rebuild and publish the index from all monthly totals.

    A full rebuild is needed because one late report can change every baseline and threshold.
    """
    # Both tables are small (they grow only with the calendar), so coalesce each to a single
    # partition to avoid a shuffle.
    totals = state.totals().coalesce(1)
    volume = monthly_volume(state.ledger().coalesce(1))
    state.index.replace(build_index_from_totals(totals, volume, settings))


def run_update(
    feed: Feed,
    state: StateFolder,
    window: RunWindow,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    days_per_save: int | None = DAYS_PER_COMMIT,
) -> Progress:
    """Ingest pending days and publish the index. Idempotent and safe to restart at any point."""
    progress = ingest_pending(
        feed, state, window, settings.filters, days_per_save=days_per_save
    )
    publish_index(state, settings)
    return progress


def run_refilter(
    feed: Feed, state: StateFolder, window: RunWindow, settings: Settings
) -> Progress:
    """Reprocess all history with new filters, keeping the old state until the new one is complete.

    Raises `IncompleteHistory` and leaves the state unchanged if any previously ingested day
    cannot be read again.
    """
    days = collect_days(calendar_days(state.spark, window.start, window.last_day))
    with _open_ingest_batch(state.spark, feed, days, window, settings.filters) as batch:
        is_ok = F.col("status") == OK
        old_days, new_days = (
            collect_days(df.filter(is_ok)) for df in (state.ledger(), batch.entries)
        )
        if missing_days := sorted(set(old_days) - set(new_days)):
            raise IncompleteHistory(
                f"{len(missing_days)} days from {missing_days[0]} to {missing_days[-1]} could not be read again, so the "
                "state is unchanged. Restore their files, or widen the dates to include them."
            )
        state.replace(batch.reports, batch.entries)
    publish_index(state, settings)
    return Progress(len(days), batch.days_recorded, batch.stopped_at)


def summarise_run(
    state: StateFolder, progress: Progress, settings: IndexSettings = DEFAULT_INDEX
) -> DataFrame:
    """Return a single-row summary of a run's progress and the resulting index."""
    days_covered = state.ledger().agg(F.count("*")).scalar()
    stored_events = (
        state.totals().selectExpr("coalesce(sum(stored_events), 0)").scalar()
    )
    index_value = F.col("index_value")
    peak_sort_key = F.when(index_value.isNotNull(), F.struct(-index_value, "month"))
    index_stats = state.index.read().agg(
        F.count("*").alias("months"),
        F.max("month").alias("latest_month"),
        F.max_by("index_smooth", "month").alias("latest_smooth"),
        F.max_by("category", "month").alias("latest_category"),
        F.max(index_value).alias("peak_index"),
        F.min_by("month", peak_sort_key).alias("peak_month"),
        *(
            category_thresholds("index_value", settings)[i].alias(name)
            for i, name in enumerate(THRESHOLD_COLUMNS)
        ),
    )
    return index_stats.select(
        (days_covered - progress.days_recorded).alias("days_done"),
        F.lit(progress.days_pending).cast("bigint").alias("days_pending"),
        F.lit(progress.stopped_at).cast("date").alias("stopped_at"),
        days_covered.alias("days_covered"),
        stored_events.alias("stored_events"),
        "*",
    )


def compare_indices(old_index: DataFrame, new_index: DataFrame) -> DataFrame:
    """Full outer join two indices on month to compare event counts, values and categories."""
    compared_columns = {
        "events": "conflict_events",
        "index": "index_value",
        "category": "category",
    }
    joined = old_index.alias("old").join(new_index.alias("new"), "month", "full")
    return joined.select(
        "month",
        *(
            F.col(f"{side}.{column}").alias(f"{side}_{name}")
            for name, column in compared_columns.items()
            for side in ("old", "new")
        ),
    )


def scored_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Merge the stored reports into dated, severity-weighted events."""
    return History(spark, data_dir).events()


def monthly_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate the stored events by month and normalise them by total feed volume."""
    history = History(spark, data_dir)
    return normalise(roll_up(history.events()), history.monthly_volume())


def rebuild_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rebuild and publish the monthly index from the stored events and the ledger."""
    published_index = create_empty_state(spark, data_dir).index
    published_index.replace(History(spark, data_dir).index())
    return published_index.read()


def _run_daily_update(
    spark: SparkSession, data_dir: DataDir
) -> tuple[StateFolder, Progress]:
    state = create_state_from_history(spark, data_dir)
    feed = ArchiveFeed(read_table(spark, data_dir, "feed_archives"))
    return state, run_update(feed, state, DAILY_RUN)


def incremental_update(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Ingest the landed archives for pending days and publish the rebuilt index."""
    state, _ = _run_daily_update(spark, data_dir)
    return state.index.read()


def update_run_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run the daily update and summarise its progress and the resulting index."""
    return summarise_run(*_run_daily_update(spark, data_dir))


def line_feed_update(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Update the stored state and the index from extracted lines instead of archives."""
    state = create_state_from_history(spark, data_dir)
    run_update(
        LineFeed(read_table(spark, data_dir, "feed_lines")), state, HALF_YEAR_RUN
    )
    return state.index.read()


def backfill_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Backfill the store, the ledger and the index from the full feed, starting from empty state."""
    state = create_empty_state(spark, data_dir)
    feed = ReportFeed(read_table(spark, data_dir, "feed_reports"))
    run_update(feed, state, BACKFILL_RUN, days_per_save=None)
    return state.index.read()


def resume_backfill(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Process a large backlog in two runs, the second resuming from the first run's commit."""
    feed = ReportFeed(read_table(spark, data_dir, "feed_reports"))
    partial_state = create_state_from_history(spark, data_dir)
    ingest_pending(feed, partial_state, BACKFILL_RUN, max_saves=1)
    resumed_state = StateFolder(spark, partial_state.path)
    run_update(feed, resumed_state, BACKFILL_RUN)
    return resumed_state.index.read()


def refilter_history(
    spark: SparkSession, data_dir: DataDir, filters: FilterSettings = REVISED_FILTERS
) -> DataFrame:
    """Reprocess all history with new filters and compare the index before and after."""
    state = create_empty_state(spark, data_dir)
    feed = ReportFeed(read_table(spark, data_dir, "feed_reports"))
    run_update(feed, state, BACKFILL_RUN, days_per_save=None)
    old_index = state.index.read()
    run_refilter(feed, state, BACKFILL_RUN, Settings(filters=filters))
    return compare_indices(old_index, state.index.read())

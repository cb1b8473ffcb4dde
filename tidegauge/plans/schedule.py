"""Simulate what a daily update schedule records, publishes and loses to late-arriving archives.

Runs are not executed one by one. The run that records each day is derived from a running maximum
over the landing times, which gives each report's validity interval in the store. Each archive is
therefore decompressed once and the store is merged once, regardless of the number of runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History, read_table
from tidegauge.frames import materialize_small_table
from tidegauge.functions.dates import month_start, is_in_days
from tidegauge.functions.parsing import finite_or_null
from tidegauge.operators.calendar import calendar_days, collect_days
from tidegauge.operators.events import filter_valid_events, severity_for_code
from tidegauge.operators.index import (
    combine_rollups,
    build_index_from_rates,
    normalise,
    roll_up,
)
from tidegauge.operators.ledger import FAILED, READ, monthly_volume, find_pending_days
from tidegauge.runtime import materialise
from tidegauge.schemas import EVENT_KEY
from tidegauge.settings import DEFAULT_SETTINGS, IndexSettings, RunWindow, Settings
from tidegauge.sources.archives import archive_name
from tidegauge.sources.feeds import open_archives
from tidegauge.sources.state import STORE_ORDER

_MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)

# A row is valid for run dates in [`since`, `until`). A null `until` means it is open-ended.
_VALIDITY_COLUMNS = ("since", "until")


@dataclass(frozen=True)
class Schedule:
    """One run a day from `first` to `last`, at a time of day that is UTC unless it has an offset.

    Like a `RunWindow`, each run covers the days from `start` to the day before the run.
    """

    first: date
    last: date
    at: time = time(13, 15)
    start: date = RunWindow.start
    grace_days: int = RunWindow.grace_days

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError("the last run must not be before the first")

    def first_run_since(self, timestamp: Column) -> Column:
        """Return the date of the first run at or after `timestamp`, ignoring the schedule's end."""
        first_run_at = datetime.combine(self.first, self.at, self.at.tzinfo or UTC)
        elapsed_micros = F.greatest(
            F.unix_micros(timestamp) - F.unix_micros(F.lit(first_run_at)), F.lit(0)
        )
        days = F.call_function(
            "div", elapsed_micros + (_MICROS_PER_DAY - 1), F.lit(_MICROS_PER_DAY)
        )
        return F.date_add(F.lit(self.first), days.cast("int"))


DAILY_SCHEDULE = Schedule(date(2024, 1, 4), date(2024, 2, 12))


def assign_days_to_runs(
    pending: DataFrame, statuses: DataFrame, schedule: Schedule
) -> DataFrame:
    """Return the run that records each pending day (null if none), with its status and row counts.

    `statuses` must include `seen_on`, the first run that sees each archive. A day is ready once it
    has ended and either an archive has landed or its grace period has expired. It is recorded when
    all earlier days are ready too. A failed transfer that has landed by then permanently blocks
    that day and all later days.
    """
    seen_on = F.col("seen_on")
    outcome = F.col("outcome")
    arrivals = statuses.groupBy("file_date").agg(
        F.min(seen_on).alias("landed_on"),
        F.min(F.when(outcome == READ, seen_on)).alias("read_on"),
        F.min(F.when(outcome == FAILED, seen_on)).alias("failed_on"),
    )
    grace_expires_on = F.date_add("file_date", schedule.grace_days + 1)
    ready_on = F.greatest(
        F.lit(schedule.first),
        F.date_add("file_date", 1),
        F.least("landed_on", grace_expires_on),
    )
    cumulative_window = Window.orderBy("file_date")
    is_unblocked = (
        F.count_if(F.col("failed_on") <= F.col("due")).over(cumulative_window) == 0
    )
    days = (
        pending.join(arrivals, "file_date", "left")
        .withColumn("due", F.max(ready_on).over(cumulative_window))
        .withColumn(
            "recorded_on",
            F.when(is_unblocked & (F.col("due") <= schedule.last), F.col("due")),
        )
        .selectExpr(
            "file_date",
            "recorded_on",
            "coalesce(read_on <= recorded_on, false) AS is_ok",
        )
    )
    by_day = days.join(statuses, "file_date", "left").groupBy(*days.columns)
    return by_day.agg(
        F.expr("sum(if(seen_on <= recorded_on, feed_rows, 0)) AS feed_rows"),
        F.expr("sum(if(seen_on > recorded_on, feed_rows, 0)) AS lost_rows"),
    )


def _explode_runs(intervals: DataFrame, schedule: Schedule) -> DataFrame:
    """Explode each row into one row per run date in its validity interval."""
    run_dates = F.explode(F.sequence(F.lit(schedule.first), F.lit(schedule.last)))
    is_valid = "run_date >= since AND (until IS NULL OR run_date < until)"
    return intervals.withColumn("run_date", run_dates).filter(is_valid)


def _build_event_versions(reports: DataFrame, settings: IndexSettings) -> DataFrame:
    """Return one row per event and validity interval in which its set of reports is unchanged.

    Reports are pre-aggregated by their own interval, so an event has at most two rows per run.
    """
    score = finite_or_null(F.col("goldstein"))
    ordered_code = F.when(F.isnotnull("root_code"), F.struct(*STORE_ORDER, "root_code"))
    partial_aggs = reports.groupBy(*EVENT_KEY, *_VALIDITY_COLUMNS).agg(
        F.min(ordered_code).alias("first"),
        F.sum(score).alias("score_sum"),
        F.count(score).alias("scores"),
        F.sum(F.coalesce("num_mentions", F.lit(1))).alias("num_mentions"),
    )
    bounds = F.flatten(
        F.collect_list(F.array(*_VALIDITY_COLUMNS)).over(Window.partitionBy(*EVENT_KEY))
    )
    versions = (
        partial_aggs.withColumn(
            "changes", F.sort_array(F.array_distinct(F.array_compact(bounds)))
        )
        .select("*", F.posexplode("changes").alias("at", "change"))
        .filter("change >= since AND (until IS NULL OR change < until)")
        .withColumns(
            {"since": F.col("change"), "until": F.get("changes", F.col("at") + 1)}
        )
        .groupBy(*EVENT_KEY, *_VALIDITY_COLUMNS)
        .agg(
            F.min("first")["root_code"].alias("root_code"),
            F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("goldstein"),
            F.sum("num_mentions").alias("num_mentions"),
        )
    )
    return filter_valid_events(versions).withColumn(
        "severity", severity_for_code(F.col("root_code"), settings)
    )


def _latest_index_per_run(
    reports: DataFrame, volumes: DataFrame, schedule: Schedule, settings: IndexSettings
) -> DataFrame:
    """Return each run's latest index row, from reports and volumes with validity intervals."""
    series_keys = ["run_date"]
    totals = _explode_runs(
        roll_up(_build_event_versions(reports, settings), _VALIDITY_COLUMNS), schedule
    )
    by_month = _explode_runs(volumes, schedule).groupBy(*series_keys, "month")
    volume = by_month.agg(F.sum("feed_total").alias("feed_total"))
    rates = normalise(combine_rollups(totals, series_keys), volume, series_keys)
    by_run = build_index_from_rates(rates, settings, series_keys).groupBy(*series_keys)
    return by_run.agg(
        F.max("month").alias("latest_month"),
        F.max_by("conflict_events", "month").alias("latest_events"),
        F.max_by("index_smooth", "month").alias("latest_smooth"),
        F.max_by("category", "month").alias("latest_category"),
    )


def _build_run_log(
    days: DataFrame, new_reports: DataFrame, schedule: Schedule
) -> DataFrame:
    """Summarise what each run records, and the first day that it leaves pending."""
    run_stats = days.groupBy(F.col("recorded_on").alias("run_date")).agg(
        F.count_if("is_ok").alias("ok_days"),
        F.count_if(~F.col("is_ok")).alias("missing_days"),
        F.sum("feed_rows").alias("feed_rows"),
        F.sum("lost_rows").alias("lost_rows"),
    )
    report_counts = new_reports.groupBy(F.col("since").alias("run_date")).agg(
        F.count("*").alias("kept_reports")
    )
    pending_intervals = days.selectExpr(
        "file_date", "date_add(file_date, 1) AS since", "recorded_on AS until"
    )
    pending_by_run = _explode_runs(pending_intervals, schedule).groupBy("run_date")
    runs = calendar_days(days.sparkSession, schedule.first, schedule.last).toDF(
        "run_date"
    )
    count_cols = ["ok_days", "missing_days", "feed_rows", "kept_reports", "lost_rows"]
    return (
        runs.join(run_stats, "run_date", "left")
        .join(report_counts, "run_date", "left")
        .join(
            pending_by_run.agg(F.min("file_date").alias("stopped_at")),
            "run_date",
            "left",
        )
        .select("run_date", *count_cols, "stopped_at")
        .fillna(0, count_cols)
    )


def replay_schedule(
    archives: DataFrame,
    store: DataFrame,
    ledger: DataFrame,
    schedule: Schedule,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per simulated run, starting from a store and its ledger (one entry per day).

    Neither input is modified. A run sees the archives that have landed by its scheduled time. A
    recorded day is never reprocessed, so rows in its late-arriving archives count as `lost_rows`
    of the run that recorded it.
    """
    window = RunWindow(schedule.last, schedule.start, grace_days=schedule.grace_days)
    pending = materialize_small_table(find_pending_days(ledger, window))
    pending_archives = archives.filter(
        is_in_days("file_name", collect_days(pending), archive_name)
    )
    seen_on = schedule.first_run_since(F.col("landed_at"))
    arrivals = pending_archives.select("archive_id", seen_on.alias("seen_on"))
    first_run_date = F.lit(schedule.first)
    null_date = F.lit(None).cast("date")
    with open_archives(
        pending_archives, settings.filters, receipts_by=["archive_id"]
    ) as batch:
        statuses = batch.receipts.join(arrivals, "archive_id")
        days = materialize_small_table(assign_days_to_runs(pending, statuses, schedule))
        ok_days = days.filter("is_ok")
        recorded_dates = F.broadcast(ok_days.select("file_date", "recorded_on"))
        new_reports = (
            batch.kept_reports.join(arrivals, "archive_id")
            .join(recorded_dates, "file_date")
            .filter("seen_on <= recorded_on")
            .withColumnRenamed("recorded_on", "since")
        )
        existing_reports = store.join(recorded_dates, "file_date", "left").withColumns(
            {"since": first_run_date, "until": F.col("recorded_on")}
        )
        new_volume = ok_days.select(
            month_start("file_date"), "feed_rows", "recorded_on"
        )
        volumes = (
            monthly_volume(ledger).withColumn("since", first_run_date).union(new_volume)
        )
        latest_index = _latest_index_per_run(
            existing_reports.unionByName(new_reports, allowMissingColumns=True),
            volumes.withColumn("until", null_date),
            schedule,
            settings.index,
        )
        runs = _build_run_log(days, new_reports, schedule).join(
            latest_index, "run_date", "left"
        )
        return materialise(runs, "schedule")


def replay_daily_schedule(
    spark: SparkSession, data_dir: DataDir, schedule: Schedule = DAILY_SCHEDULE
) -> DataFrame:
    """Report what each daily run records and publishes, where it stops and what arrives late."""
    history = History(spark, data_dir)
    archives = read_table(spark, data_dir, "feed_archives")
    return replay_schedule(
        archives, history.stored(), history.ledger(), schedule, history.settings
    )

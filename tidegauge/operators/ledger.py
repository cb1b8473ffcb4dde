"""The ledger: one entry per processed file date, with that day's unfiltered feed row count.

It is both the progress log of the update jobs and the denominator of every rate. Dividing by
feed volume keeps the index from drifting as the feed adds more sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import month_start
from tidegauge.operators.calendar import calendar_days
from tidegauge.settings import RunWindow

LEDGER_COLUMNS = ("file_date", "total_events", "status")
LEDGER_SCHEMA = "file_date DATE, total_events BIGINT, status STRING"

# Day statuses. Days that are not yet published are never written to the ledger.
OK = "ok"
MISSING = "missing"
NOT_PUBLISHED = "not_published"

# Ingestion outcomes for a single delivered file.
READ = "read"
UNREADABLE = "unreadable"
FAILED = "failed"


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate ledger entries by `file_date`, keeping the first one written."""
    first_entry = F.min_by(F.struct("total_events", "status"), "entry_seq").alias(
        "entry"
    )
    return entries.groupBy("file_date").agg(first_entry).select("file_date", "entry.*")


def daily_volume(ledger: DataFrame) -> DataFrame:
    """Return `day` and `volume` for the days whose file was read successfully."""
    ok_entries = ledger.filter(F.col("status") == OK)
    return ok_entries.selectExpr("file_date AS day", "total_events AS volume")


def monthly_volume(ledger: DataFrame) -> DataFrame:
    """Compute `feed_total` per `month` from the ledger."""
    return (
        daily_volume(ledger)
        .groupBy(month_start("day"))
        .agg(F.sum("volume").alias("feed_total"))
    )


def monthly_feed_volume(feed: DataFrame) -> DataFrame:
    """Compute `feed_total` per `month` by counting rows in the unfiltered feed."""
    return feed.groupBy(month_start("file_date")).agg(F.count("*").alias("feed_total"))


def build_feed_statuses(feed: DataFrame) -> DataFrame:
    """Build file statuses for an already parsed feed, marking each day with rows as read."""
    daily_counts = feed.groupBy("file_date").agg(F.count("*").alias("feed_rows"))
    return daily_counts.withColumn("outcome", F.lit(READ))


def find_pending_days(ledger: DataFrame, window: RunWindow) -> DataFrame:
    """Return the days in the window with no ledger entry of any status, including interior gaps."""
    days = calendar_days(ledger.sparkSession, window.start, window.last_day)
    return days.join(ledger, "file_date", "left_anti")


def classify_days(
    days: DataFrame, file_statuses: DataFrame, window: RunWindow
) -> DataFrame:
    """Assign each day a status and a volume, and flag whether a run may record it.

    `file_statuses` holds any number of (`file_date`, `outcome`, `feed_rows`) rows per day. A failed
    transfer blocks its day regardless of age, because a retry may still succeed. Nothing is
    recorded from the first blocked day onwards, so the next run resumes from there.
    """
    outcome = F.col("outcome")
    daily_outcomes = file_statuses.groupBy("file_date").agg(
        F.bool_or(outcome == FAILED).alias("any_failed"),
        F.bool_or(outcome == READ).alias("any_read"),
        F.sum("feed_rows").alias("feed_rows"),
    )
    is_awaiting_file = F.isnull("any_read") & (
        F.col("file_date") >= window.awaited_from
    )
    status = (
        F.when(F.col("any_failed") | is_awaiting_file, NOT_PUBLISHED)
        .when(F.col("any_read"), OK)
        .otherwise(MISSING)
    )
    classified = days.join(F.broadcast(daily_outcomes), "file_date", "left").withColumn(
        "status", status
    )
    is_blocked = F.bool_or(F.col("status") == NOT_PUBLISHED).over(
        Window.orderBy("file_date")
    )
    return classified.select(
        "file_date",
        "status",
        F.when(F.col("status") == OK, F.col("feed_rows"))
        .otherwise(0)
        .alias("total_events"),
        (~is_blocked).alias("recorded"),
    )


def select_recordable_entries(classified: DataFrame) -> DataFrame:
    """Select the ledger entries that a run appends, from the result of `classify_days`."""
    return classified.filter("recorded").select(*LEDGER_COLUMNS)

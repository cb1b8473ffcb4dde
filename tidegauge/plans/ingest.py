"""Ingest stages as standalone jobs: scan, classify days, filter, merge and update the ledger."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.dataset import (
    DataDir,
    History,
    create_state_from_history,
    create_job_folder,
    read_table,
)
from tidegauge.frames import cached
from tidegauge.functions.dates import is_in_days
from tidegauge.operators.calendar import collect_days
from tidegauge.operators.events import event_month, merge_into_events, parse_measures
from tidegauge.operators.filters import keep_reports
from tidegauge.operators.ledger import (
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    OK,
    classify_days,
    build_feed_statuses,
    find_pending_days,
    select_recordable_entries,
)
from tidegauge.plans.updates import BACKFILL_RUN, DAILY_RUN
from tidegauge.settings import DEFAULT_FILTERS, FilterSettings, RunWindow
from tidegauge.sources.archives import (
    extract_archive_lines,
    archive_name,
    summarise_archive_statuses,
    unpack_archives,
    select_unpacked_reports,
)
from tidegauge.sources.feeds import ReportFeed
from tidegauge.sources.folders import VersionedFolder
from tidegauge.sources.lines import parse_lines
from tidegauge.sources.published import PublishedCsv
from tidegauge.sources.state import LAST_SAVE_FILE, STORE_ORDER, StateFolder

_MONTH_MANIFEST = "_MONTHS"


def unpack_to_folder(archives: DataFrame, folder: str) -> DataFrame:
    """Unpack archives into `<folder>/lines` and return their reports.

    Each archive's status (read, unreadable or failed) is written to `<folder>/receipts`.
    """
    unpacked = unpack_archives(archives)
    unpacked.write.parquet(f"{folder}/lines")
    staged_lines = archives.sparkSession.read.schema(unpacked.schema).parquet(
        f"{folder}/lines"
    )
    summarise_archive_statuses(staged_lines).write.csv(
        f"{folder}/receipts", header=True
    )
    return select_unpacked_reports(staged_lines)


def preview_pending_days(
    archives: DataFrame, ledger: DataFrame, window: RunWindow
) -> DataFrame:
    """Classify each pending day as a dry run. Only those days' archives are opened."""
    pending = find_pending_days(ledger, window)
    pending_archives = archives.filter(
        is_in_days("file_name", collect_days(pending), archive_name)
    )
    return classify_days(
        pending,
        summarise_archive_statuses(extract_archive_lines(pending_archives)),
        window,
    )


def record_daily_volume(
    feed: DataFrame,
    folder: str,
    window: RunWindow,
    initial_ledger: DataFrame | None = None,
) -> DataFrame:
    """Add each pending day's volume to the ledger CSV in `folder`, and return the ledger.

    No reports are stored, so this only tracks volume. The first run starts from `initial_ledger`
    if given, otherwise from an empty ledger. `is_new` flags the entries added by the latest run.
    """
    published = PublishedCsv(
        feed.sparkSession, folder, f"{LEDGER_SCHEMA}, is_new BOOLEAN"
    )
    use_initial_ledger = (
        initial_ledger is not None and published.versions.current() is None
    )
    ledger = (initial_ledger if use_initial_ledger else published.read()).select(
        *LEDGER_COLUMNS
    )
    pending = find_pending_days(ledger, window)
    statuses = build_feed_statuses(
        feed.filter(is_in_days("file_date", collect_days(pending)))
    )
    new_entries = select_recordable_entries(classify_days(pending, statuses, window))
    published.replace(
        ledger.withColumn("is_new", F.lit(False)).union(
            new_entries.withColumn("is_new", F.lit(True))
        )
    )
    return published.read()


def upsert_events(
    feed: DataFrame, state: StateFolder, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Store the days of `feed` that are not in the ledger, and return the merged event table.

    `change_type` shows how the latest batch of new days affected each event. The upsert is
    idempotent: applying the same days again writes nothing and returns the same table.
    """
    new_statuses = build_feed_statuses(feed).join(
        F.broadcast(state.ledger()), "file_date", "left_anti"
    )
    entries = new_statuses.select(
        "file_date", F.col("feed_rows").alias("total_events"), F.lit(OK).alias("status")
    )
    with cached(entries):
        if days := collect_days(entries):
            with ReportFeed(feed).open(days, filters) as batch:
                state.add(batch.kept_reports, entries)
    return refresh_merged_store(state)


def refresh_merged_store(state: StateFolder) -> DataFrame:
    """Refresh and return the store with one row per event, as Parquet partitioned by event month.

    After new saves, a version is written with only the changed months. Its manifest maps each
    month to the version that contains it.
    """
    latest_save = max(state.saves(), default=0)
    versions = VersionedFolder(state.spark, f"{state.path}/events")
    last_merged_save = int(versions.current_note(LAST_SAVE_FILE) or 0)
    manifest = json.loads(versions.current_note(_MONTH_MANIFEST) or "{}")
    changed_months = state.months_changed_since(last_merged_save)
    save_id = F.coalesce("save", F.lit(0))
    save_bounds = [
        F.min(save_id).alias("first_save"),
        F.max(save_id).alias("last_save"),
    ]
    events = merge_into_events(
        state.store(changed_months), order=("save", *STORE_ORDER), extra=save_bounds
    )
    if last_merged_save != latest_save:
        manifest = (
            {}
            if changed_months is None
            else {month: manifest[month] for month in manifest.keys() - changed_months}
        )
        with versions.next() as version:
            rebalanced = events.withColumn("event_month", event_month()).hint(
                "rebalance", "event_month"
            )
            rebalanced.write.partitionBy("event_month").parquet(versions.path(version))
            written_partitions = versions.find([version], "event_month=*")
            manifest |= {
                folder.rpartition("=")[2]: version for folder in written_partitions
            }
            versions.mark(version, _MONTH_MANIFEST, json.dumps(manifest))
            versions.mark(version, LAST_SAVE_FILE, str(latest_save))

    partition_paths = (
        f"{versions.path(version)}/event_month={month}"
        for month, version in manifest.items()
    )
    incremental_save = latest_save if latest_save != state.last_replacement() else -1
    change_type = (
        F.when(F.col("first_save") == incremental_save, "inserted")
        .when(F.col("last_save") == incremental_save, "updated")
        .otherwise("unchanged")
    )
    merged = state.spark.read.schema(events.schema).parquet(*partition_paths)
    return merged.withColumn("change_type", change_type).drop("first_save", "last_save")


def scan_feed_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse raw feed lines into the eleven report fields and their file date, and deduplicate."""
    return parse_lines(read_table(spark, data_dir, "feed_lines")).distinct()


def scan_archives(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Unpack landed ZIP archives into reports. Corrupt ones are skipped without failing the job."""
    archives = read_table(spark, data_dir, "feed_archives")
    return unpack_to_folder(archives, create_job_folder(spark, data_dir, "unpacked"))


def archive_receipts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each landed archive's status (read, unreadable or failed) and row count."""
    return summarise_archive_statuses(
        extract_archive_lines(read_table(spark, data_dir, "feed_archives"))
    )


def classify_pending_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the pending days with their status, and flag those that a run may record."""
    archives = read_table(spark, data_dir, "feed_archives")
    return preview_pending_days(archives, History(spark, data_dir).entries(), DAILY_RUN)


def filter_reports(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Filter to hostile, timely reports between the monitored countries in the monitored waters."""
    return keep_reports(read_table(spark, data_dir, "feed_reports"))


def merge_reports(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Merge the filtered reports of each incident into one event."""
    return merge_into_events(parse_measures(filter_reports(spark, data_dir)))


def upsert_event_store(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert the filtered reports of unprocessed days into the event store."""
    feed = read_table(spark, data_dir, "feed_reports")
    return upsert_events(feed, create_state_from_history(spark, data_dir))


def update_ledger(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each pending day's feed volume and add it to the ledger."""
    feed = read_table(spark, data_dir, "feed_reports")
    initial_ledger = History(spark, data_dir).ledger()
    return record_daily_volume(
        feed, create_job_folder(spark, data_dir, "ledger"), BACKFILL_RUN, initial_ledger
    )

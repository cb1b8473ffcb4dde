"""Streaming jobs that filter, route, merge and count individual reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidegauge.dataset import DataDir, create_job_folder, read_table
from tidegauge.frames import read_parquet_or_empty
from tidegauge.operators.events import merge_into_events, parse_measures
from tidegauge.operators.filters import (
    keep_reports,
    passes_filters_through,
    with_filter_progress,
)
from tidegauge.operators.index import per_100k
from tidegauge.operators.profiles import match_profiles
from tidegauge.schemas import EVENT_KEY
from tidegauge.sources.lines import PARSED_LINE_SCHEMA, parse_lines
from tidegauge.sources.published import PublishedCsv
from tidegauge.streaming.job import StreamJob
from tidegauge.streaming.tables import UpsertTable

MATCH_SCHEMA = (
    "profile_id BIGINT, row_seq BIGINT, file_date DATE, lag_days INT, keyword STRING"
)
MERGED_EVENT_SCHEMA = (
    "sqldate STRING, a1_country STRING, a2_country STRING, event_code STRING, action_geo STRING, "
    "root_code STRING, goldstein DOUBLE, num_mentions BIGINT, action_lat STRING, "
    "action_long STRING, source_url STRING, file_date DATE, reports BIGINT"
)
DAILY_VOLUME_SCHEMA = (
    "file_date DATE, total_events BIGINT, kept_reports BIGINT, "
    "month_total BIGINT, month_kept BIGINT, kept_per_100k DOUBLE"
)


class FilteredReportStream(StreamJob):
    """Parses and filters raw lines, appending each resulting report exactly once.

    Redelivered lines are deduplicated after filtering, so state holds only the IDs that pass.
    """

    @property
    def _path(self) -> str:
        return f"{self.folder}/reports"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        reports_df = keep_reports(
            parse_lines(stream_df), self.settings.filters
        ).dropDuplicates(["line_id"])
        return reports_df.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self._path, PARSED_LINE_SCHEMA)


@dataclass(kw_only=True)
class WatchMatchStream(StreamJob):
    """Matches reports against watch profiles. The query is stateless."""

    profiles: DataFrame

    @property
    def _path(self) -> str:
        return f"{self.folder}/matches"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        matches_df = match_profiles(stream_df, self.profiles)
        output_df = matches_df.select(
            "profile_id", "row_seq", "file_date", "lag_days", "keyword"
        )
        return output_df.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self._path, MATCH_SCHEMA)


class MergedEventStream(StreamJob):
    """Merges reports into events.

    Runs the batch merge as a streaming aggregation. State holds sums, counts and the sort position
    of each first value, so late and on-time reports produce the same result.
    """

    @property
    def _events(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/events", MERGED_EVENT_SCHEMA, EVENT_KEY
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        events_df = merge_into_events(
            parse_measures(keep_reports(stream_df, self.settings.filters))
        )
        return events_df.writeStream.outputMode("update").foreachBatch(
            self._events.upsert
        )

    def result(self) -> DataFrame:
        return self._events.read()


class DailyVolumeStream(StreamJob):
    """Aggregates reports into daily counts with a month-to-date rate. State is one row per day."""

    @property
    def _days(self) -> PublishedCsv:
        return PublishedCsv(self.spark, f"{self.folder}/days", DAILY_VOLUME_SCHEMA)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        grouped_by_day = with_filter_progress(stream_df, self.settings.filters).groupBy(
            "file_date"
        )
        daily_df = grouped_by_day.agg(
            F.count("*").alias("total_events"),
            F.count_if(passes_filters_through()).alias("kept_reports"),
        )
        return daily_df.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, daily_df: DataFrame, _batch_id: int) -> None:
        month_to_date_window = Window.partitionBy(
            F.trunc("file_date", "month")
        ).orderBy("file_date")
        running_totals_df = daily_df.withColumns(
            {
                "month_total": F.sum("total_events").over(month_to_date_window),
                "month_kept": F.sum("kept_reports").over(month_to_date_window),
            }
        )
        rate = per_100k("month_kept", "month_total")
        self._days.replace(running_totals_df.withColumn("kept_per_100k", rate))

    def result(self) -> DataFrame:
        return self._days.read()


def stream_filter_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse and filter raw lines as they arrive, appending each resulting report exactly once."""
    job = FilteredReportStream(spark, create_job_folder(spark, data_dir, "kept-lines"))
    # Partition by row index rather than ID so that duplicates of a line can arrive in different runs.
    return job.replay(
        read_table(spark, data_dir, "feed_lines"), by=F.col("_metadata.row_index")
    )


def stream_watch_matches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Route each incoming report to every watch profile that it matches."""
    profiles_df = read_table(spark, data_dir, "watch_profiles")
    job = WatchMatchStream(
        spark, create_job_folder(spark, data_dir, "watch-matches"), profiles=profiles_df
    )
    return job.replay(read_table(spark, data_dir, "feed_reports"))


def stream_merge_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Maintain the merged events table, upserting each event as its reports arrive."""
    job = MergedEventStream(spark, create_job_folder(spark, data_dir, "merged-events"))
    return job.replay(read_table(spark, data_dir, "feed_reports"))


def stream_daily_volume(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Maintain live daily counts and a month-to-date rate comparable with completed months."""
    job = DailyVolumeStream(spark, create_job_folder(spark, data_dir, "daily-volume"))
    return job.replay(read_table(spark, data_dir, "feed_reports"))

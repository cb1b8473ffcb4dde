"""Streaming jobs that detect multi-day patterns: surges by country pair and episodes by location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidegauge.analysis.escalation import EPISODE_KEYS, MAX_GAP_DAYS
from tidegauge.dataset import DataDir, create_job_folder, read_table
from tidegauge.functions.parsing import parse_day
from tidegauge.operators.events import counterpart_of
from tidegauge.operators.filters import is_hostile, keep_reports
from tidegauge.streaming.job import StreamJob
from tidegauge.streaming.tables import UpsertTable

DIRECTED_PAIR_KEYS = ("a1_country", "a2_country")
PAIR_DAY_KEYS = (*DIRECTED_PAIR_KEYS, "file_date")

# A surge is a week with at least 10 reports and at least 3x the average of the previous four weeks.
RECENT_DAYS = 7
BASELINE_DAYS = 28
MIN_SURGE_REPORTS = 10
SURGE_FACTOR = 3

_LOOKBACK_DAYS = RECENT_DAYS + BASELINE_DAYS - 1

_PAIR_DAY_SCHEMA = "a1_country STRING, a2_country STRING, file_date DATE"
_COUNTS_SCHEMA = f"{_PAIR_DAY_SCHEMA}, reports BIGINT"
_ALERTS_SCHEMA = f"{_PAIR_DAY_SCHEMA}, recent BIGINT, earlier BIGINT, is_raised BOOLEAN"
_FRONT_SCHEMA = "counterpart STRING, action_geo STRING"
_ACTIVITY_SCHEMA = "reports BIGINT, peak_code STRING"
_FRONT_DAYS_SCHEMA = f"{_FRONT_SCHEMA}, day DATE, {_ACTIVITY_SCHEMA}"
_EPISODES_SCHEMA = f"{_FRONT_SCHEMA}, episodes ARRAY<STRUCT<start_date DATE, end_date DATE, {_ACTIVITY_SCHEMA}>>"


def detect_surges(counts_df: DataFrame) -> DataFrame:
    """Compute `recent`, `earlier` and `is_raised` from each directed pair's daily `reports` count.

    Days with `recent` below the minimum are dropped. Counts never decrease, so those days have no
    alert to retract.
    """
    pair_window = Window.partitionBy(*DIRECTED_PAIR_KEYS).orderBy(
        F.unix_date("file_date")
    )
    rolling_sums = {
        "recent": F.sum("reports").over(pair_window.rangeBetween(1 - RECENT_DAYS, 0)),
        "earlier": F.sum("reports").over(
            pair_window.rangeBetween(-_LOOKBACK_DAYS, -RECENT_DAYS)
        ),
    }
    recent = F.col("recent")
    baseline = F.col("earlier")
    return (
        counts_df.withColumns(rolling_sums)
        .fillna({"earlier": 0})
        .filter(recent >= MIN_SURGE_REPORTS)
        .withColumn(
            "is_raised", recent * BASELINE_DAYS >= baseline * RECENT_DAYS * SURGE_FACTOR
        )
        .drop("reports")
    )


class SurgeAlertStream(StreamJob):
    """Raises alerts on surges in reports of one country's hostility toward another.

    Maintains a count per pair and day. Each micro-batch re-evaluates the affected pairs from their
    earliest changed day, so a late report can raise or retract an alert.
    """

    @property
    def _counts(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/counts", _COUNTS_SCHEMA, PAIR_DAY_KEYS
        )

    @property
    def _alerts(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/alerts", _ALERTS_SCHEMA, PAIR_DAY_KEYS
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        with_actors_df = stream_df.dropna(subset=list(DIRECTED_PAIR_KEYS))
        hostile_df = with_actors_df.filter(is_hostile(self.settings.filters))
        counts_df = hostile_df.groupBy(*PAIR_DAY_KEYS).agg(
            F.count("*").alias("reports")
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(
            self._apply_batch
        )

    def _apply_batch(self, changed_counts_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(changed_counts_df, batch_id)
        surges_df = detect_surges(self._counts_around_changes(batch_id))
        affected_df = surges_df.filter("file_date >= first_change").drop("first_change")
        self._alerts.upsert(affected_df, batch_id)

    def _counts_around_changes(self, batch_id: int) -> DataFrame:
        """Return the latest counts for pairs changed by a batch, including the lookback window."""
        versions_df = self._counts.versions()
        changed_df = versions_df.filter(F.col("batch_id") == batch_id)
        first_change = F.min("file_date").alias("first_change")
        # This lower bound applies to all pairs and lets the scan skip files for older days.
        cutoff_date = changed_df.agg(
            F.date_sub(F.min("file_date"), _LOOKBACK_DAYS)
        ).scalar()
        lookback_df = (
            versions_df.filter(F.col("file_date") >= cutoff_date)
            .join(
                changed_df.groupBy(*DIRECTED_PAIR_KEYS).agg(first_change),
                list(DIRECTED_PAIR_KEYS),
            )
            .filter(F.col("file_date") >= F.date_sub("first_change", _LOOKBACK_DAYS))
        )
        return self._counts.newest(lookback_df)

    def result(self) -> DataFrame:
        return self._alerts.read().filter("is_raised").drop("is_raised")


def aggregate_episodes(daily_df: DataFrame) -> DataFrame:
    """Sessionize daily activity into an `episodes` array, one row per counterpart and location."""
    day_window = Window.partitionBy(*EPISODE_KEYS).orderBy("day")
    follows_gap = F.datediff("day", F.lag("day").over(day_window)) > MAX_GAP_DAYS
    episode = F.struct(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.sum("reports").alias("reports"),
        F.max("peak_code").alias("peak_code"),
    )
    return (
        daily_df.withColumn("follows_gap", follows_gap)
        .withColumn("number", F.count_if("follows_gap").over(day_window))
        .groupBy(*EPISODE_KEYS, "number")
        .agg(episode.alias("episode"))
        .groupBy(*EPISODE_KEYS)
        .agg(F.collect_list("episode").alias("episodes"))
    )


class EpisodeStream(StreamJob):
    """Sessionizes reports into episodes per front, i.e. per (counterpart, location) key.

    Maintains a count per key and event day. Each micro-batch recomputes the episodes of the
    affected keys, so a late report can extend an episode or merge two.
    """

    @property
    def _days(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/days",
            _FRONT_DAYS_SCHEMA,
            (*EPISODE_KEYS, "day"),
        )

    @property
    def _episodes(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/fronts", _EPISODES_SCHEMA, EPISODE_KEYS
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        with_location_df = keep_reports(stream_df, self.settings.filters).filter(
            "action_geo IS NOT NULL"
        )
        daily_df = with_location_df.groupBy(
            counterpart_of(self.settings.filters.focal).alias("counterpart"),
            "action_geo",
            parse_day(F.col("sqldate")).alias("day"),
        ).agg(F.count("*").alias("reports"), F.max("root_code").alias("peak_code"))
        return daily_df.writeStream.outputMode("update").foreachBatch(self._apply_batch)

    def _apply_batch(self, changed_days_df: DataFrame, batch_id: int) -> None:
        self._days.upsert(changed_days_df, batch_id)
        versions_df = self._days.versions()
        changed_keys_df = versions_df.filter(F.col("batch_id") == batch_id).select(
            *EPISODE_KEYS
        )
        daily_df = self._days.newest(
            versions_df.join(changed_keys_df, list(EPISODE_KEYS), "left_semi")
        )
        self._episodes.upsert(aggregate_episodes(daily_df), batch_id)

    def result(self) -> DataFrame:
        return self._episodes.read().select(*EPISODE_KEYS, F.inline("episodes"))


def stream_surge_alerts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Raise an alert when hostile reports reach three times their recent weekly average."""
    job = SurgeAlertStream(spark, create_job_folder(spark, data_dir, "surge-alerts"))
    return job.replay(read_table(spark, data_dir, "feed_reports"))


def stream_episodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Track ongoing episodes per counterpart and location as reports arrive out of order."""
    job = EpisodeStream(spark, create_job_folder(spark, data_dir, "episodes"))
    return job.replay(read_table(spark, data_dir, "feed_reports"))

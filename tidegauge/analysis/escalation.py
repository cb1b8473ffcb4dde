"""Escalation analysis per location: replies, episodes and transitions between hostility levels.

To limit skew, no window partition holds all events of a high-volume location. Replies are matched
within short time buckets, and episodes and transitions pre-aggregate to one row per location and
day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History
from tidegauge.operators.filters import is_hostile

EPISODE_KEYS = ("counterpart", "action_geo")
MAX_GAP_DAYS = 7


def find_replies(events: DataFrame, within_days: int = 30) -> DataFrame:
    """Match each event to the target's first reply at the same location on a later day.

    Ties on that day are broken by highest severity, then by lowest `event_id`.
    """
    # Emit each event as a lookup row and, with actor and target swapped, as a candidate reply
    # (`is_offer`). Candidates are also copied to the previous time bucket to match across buckets.
    bucketed = events.withColumn(
        "period", F.floor(F.unix_date("event_date") / within_days)
    )
    timeline = bucketed.selectExpr(
        "event_id",
        "event_date",
        "severity",
        "action_geo",
        """stack(3,
            false, a1_country, a2_country, period,
            true, a2_country, a1_country, period,
            true, a2_country, a1_country, period - 1
        ) AS (is_offer, actor, target, period)""",
    ).filter("action_geo IS NOT NULL OR NOT is_offer")
    # In descending date order, the last preceding candidate is the best of the nearest later day.
    reply_window = (
        Window.partitionBy("actor", "target", "action_geo", "period")
        .orderBy(F.desc("event_date"), "is_offer", "severity", F.desc("event_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidate = F.when(
        F.col("is_offer"), F.struct("event_id", "event_date", "severity")
    )
    reply_days = F.datediff("reply.event_date", "event_date")
    return (
        timeline.withColumn(
            "reply", F.last(candidate, ignorenulls=True).over(reply_window)
        )
        .filter("NOT is_offer")
        .withColumn("reply", F.when(reply_days <= within_days, F.col("reply")))
        .select(
            "event_id",
            F.col("reply.event_id").alias("reply_id"),
            reply_days.alias("reply_days"),
            (F.col("reply.severity") > F.col("severity")).alias("harsher"),
        )
    )


def find_episodes(events: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Sessionise events per counterpart and location, splitting on gaps over `max_gap_days`."""
    daily_totals = (
        events.filter("action_geo IS NOT NULL")
        .groupBy(*EPISODE_KEYS, "event_date")
        .agg(
            F.count("*").alias("events"),
            F.sum("num_mentions").alias("mentions"),
            F.max("severity").alias("severity"),
        )
    )
    date_window = Window.partitionBy(*EPISODE_KEYS).orderBy("event_date")
    gap = F.datediff("event_date", F.lag("event_date").over(date_window))
    sessionised = daily_totals.withColumn("after_lull", gap > max_gap_days).withColumn(
        "episode", F.count_if("after_lull").over(date_window)
    )
    episodes = sessionised.groupBy(*EPISODE_KEYS, "episode").agg(
        F.min("event_date").alias("start_date"),
        F.max("event_date").alias("end_date"),
        F.count("*").alias("active_days"),
        F.sum("events").alias("events"),
        F.sum("mentions").alias("mentions"),
        F.min_by("severity", "event_date").alias("opening_severity"),
        F.max("severity").alias("peak_severity"),
        F.min_by("event_date", F.struct(-F.col("severity"), "event_date")).alias(
            "peak_date"
        ),
    )
    escalated = F.col("peak_severity") > F.col("opening_severity")
    return episodes.drop("episode").withColumn("escalated", escalated)


def count_transitions(events: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Count transitions in a location's highest root code from one active day to the next."""
    daily_levels = (
        events.filter(F.isnotnull("action_geo") & is_hostile())
        .groupBy(*EPISODE_KEYS, "event_date")
        .agg(F.max("root_code").alias("from_code"))
    )
    date_window = Window.partitionBy(*EPISODE_KEYS).orderBy("event_date")
    level_pairs = daily_levels.withColumns(
        {
            "to_code": F.lead("from_code").over(date_window),
            "days": F.datediff(F.lead("event_date").over(date_window), "event_date"),
        }
    )
    transitions = (
        level_pairs.filter(F.col("days") <= max_gap_days)
        .groupBy("counterpart", "from_code", "to_code")
        .agg(F.count("*").alias("transitions"), F.avg("days").alias("mean_days"))
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("counterpart", "from_code")
    )
    return transitions.withColumn("probability", F.col("transitions") / outgoing_total)


def response_times(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the target's reply to each event at the same location and flag more severe replies."""
    return find_replies(History(spark, data_dir).events())


def escalation_episodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group events into episodes per counterpart and location, and flag those that escalated."""
    return find_episodes(History(spark, data_dir).events())


def escalation_transitions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate transition probabilities between hostility levels at the same location."""
    return count_transitions(History(spark, data_dir).events())

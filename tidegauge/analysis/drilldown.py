"""Drill-downs into the monthly index: attribution, subtotals and top events."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History
from tidegauge.functions.dates import month_start
from tidegauge.operators.index import (
    combine_rollups,
    build_index_from_rates,
    normalise,
    roll_up,
    weighted_sum,
)
from tidegauge.operators.skew import top_n_per_group
from tidegauge.runtime import materialise
from tidegauge.settings import DEFAULT_INDEX, IndexSettings

CELL_KEYS = ("counterpart", "root_code")

# Scores that cancel out leave a floating-point error rather than an exact zero.
_SCORE_EPSILON = 1e-12


def attribute_index(
    events: DataFrame, volume: DataFrame, settings: IndexSettings = DEFAULT_INDEX
) -> DataFrame:
    """Attribute each month's index value and its change to counterparts and root codes.

    Each index component is allocated in proportion to the cell's share of it. A month's
    contributions therefore sum to its index value, and its deltas sum to the change since the
    previous month with a non-null value.
    """
    cells = materialise(roll_up(events, CELL_KEYS), "cells")
    index = build_index_from_rates(normalise(combine_rollups(cells), volume), settings)
    count = F.col("conflict_events")
    severity = F.col("weighted_events")
    score = F.col("avg_goldstein") * count
    has_score = F.abs("avg_goldstein") > _SCORE_EPSILON
    month_window = Window.orderBy("month")
    monthly_factors = index.filter("index_value IS NOT NULL").select(
        "month",
        F.lag("month").over(month_window).alias("previous_month"),
        F.lead("month").over(month_window).alias("next_month"),
        F.try_divide("idx_weighted", severity).alias("per_severity"),
        (F.col("idx_count") / count).alias("per_event"),
        F.when(has_score, F.col("idx_goldstein") / score).alias("per_score"),
    )
    components = [
        severity * F.col("per_severity"),
        count * F.col("per_event"),
        score * F.col("per_score"),
    ]
    allocated = cells.join(
        F.broadcast(monthly_factors.fillna(0.0)), "month"
    ).withColumn("share", weighted_sum(components, astuple(settings.weights)))
    # Add each cell's share to its own month's delta and subtract it from the next month's.
    delta_rows = allocated.selectExpr(
        *CELL_KEYS,
        """stack(2,
            month, conflict_events, share, if(previous_month IS NULL, NULL, share),
            next_month, 0L, 0D, -share
        ) AS (month, events, contribution, delta)""",
    )
    return (
        delta_rows.filter("month IS NOT NULL")
        .groupBy("month", *CELL_KEYS)
        .agg(*(F.sum(name).alias(name) for name in ("events", "contribution", "delta")))
    )


def cube_events(events: DataFrame) -> DataFrame:
    """Cube events by month, counterpart and root code. A null dimension marks a subtotal."""
    # Pre-aggregate by location, because the cube expands each input row into eight grouping sets.
    location_totals = events.groupBy(
        month_start("event_date"), *CELL_KEYS, "action_geo"
    ).agg(
        F.count("*").alias("events"),
        *(
            F.sum(name).alias(name)
            for name in ("severity", "goldstein", "num_mentions")
        ),
    )
    return location_totals.cube("month", *CELL_KEYS).agg(
        F.sum("events").alias("events"),
        F.sum("severity").alias("severity_sum"),
        (F.sum("goldstein") / F.sum("events")).alias("avg_goldstein"),
        F.sum("num_mentions").alias("mentions"),
        F.count_distinct("action_geo").alias("places"),
    )


def get_most_mentioned_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's most mentioned events with their share of the month's mentions."""
    top_events = top_n_per_group(
        events.withColumn("month", month_start("event_date")),
        ["month"],
        [F.desc("num_mentions"), F.desc("severity"), "event_id"],
        limit,
        amount=F.col("num_mentions"),
        spread_by="event_id",
    )
    return top_events.select(
        "month",
        "row_no",
        "event_id",
        "event_date",
        "a1_country",
        "a2_country",
        "event_code",
        "action_geo",
        "num_mentions",
        F.try_divide("num_mentions", "group_total").alias("mention_share"),
        "source_url",
    )


def index_change_attribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Break down each month's index value and its change by counterpart and root code."""
    history = History(spark, data_dir)
    return attribute_index(history.events(), history.monthly_volume())


def event_cube(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Precompute drill-down totals by month, counterpart and root code, with all subtotals."""
    return cube_events(History(spark, data_dir).events())


def top_events_per_month(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the ten most mentioned events of each month, to explain the index's peaks."""
    return get_most_mentioned_events(History(spark, data_dir).events())

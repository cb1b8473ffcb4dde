"""Index revisions caused by late-arriving reports, and nowcasts of final monthly event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History
from tidegauge.functions.dates import month_number, month_start
from tidegauge.functions.parsing import finite_or_null
from tidegauge.operators.calendar import series_as_array
from tidegauge.operators.events import (
    filter_valid_events,
    merge_into_events,
    severity_for_code,
)
from tidegauge.operators.index import (
    combine_rollups,
    build_index_from_rates,
    normalise,
    roll_up,
)
from tidegauge.operators.ledger import monthly_volume
from tidegauge.schemas import EVENT_KEY
from tidegauge.settings import DEFAULT_INDEX, IndexSettings


def _build_event_versions(reports: DataFrame, settings: IndexSettings) -> DataFrame:
    """Build SCD Type 2 event versions, each valid for the file months in [`since`, `until`)."""
    score = finite_or_null(F.col("goldstein"))
    increments = merge_into_events(
        reports.withColumn("since", month_start("file_date")),
        within=["since"],
        extra=[F.sum(score).alias("score_sum"), F.count(score).alias("scores")],
    )
    event_window = Window.partitionBy(*EVENT_KEY).orderBy("since")
    mean_score = F.try_divide(
        F.sum("score_sum").over(event_window), F.sum("scores").over(event_window)
    )
    versions = increments.select(
        "sqldate",
        "since",
        F.lead("since").over(event_window).alias("until"),
        F.first("root_code", ignorenulls=True).over(event_window).alias("root_code"),
        mean_score.alias("goldstein"),
        F.sum("num_mentions").over(event_window).alias("num_mentions"),
    )
    return filter_valid_events(versions).withColumn(
        "severity", severity_for_code(F.col("root_code"), settings)
    )


def replay_vintages(
    reports: DataFrame, ledger: DataFrame, settings: IndexSettings = DEFAULT_INDEX
) -> DataFrame:
    """Rebuild the index as of the end of each month in the ledger.

    Event versions are first aggregated by validity interval, so only those small aggregates are
    replicated for every vintage, rather than the events themselves.
    """
    vintages = series_as_array(
        ledger.select(month_start("file_date").alias("vintage")).distinct()
    )
    interval_totals = roll_up(
        _build_event_versions(reports, settings), ["since", "until"]
    )
    vintage_totals = interval_totals.select("*", F.inline(vintages)).filter(
        "vintage >= since AND (until IS NULL OR vintage < until)"
    )
    series_keys = ["vintage"]
    rates = normalise(
        combine_rollups(vintage_totals, series_keys),
        monthly_volume(ledger),
        series_keys,
    )
    index = build_index_from_rates(
        rates.filter("month <= vintage"), settings, series_keys
    )
    vintage_window = Window.partitionBy("month").orderBy("vintage")
    return index.select(
        "vintage",
        "month",
        "conflict_events",
        "total_mentions",
        "index_value",
        "category",
        (
            F.col("conflict_events") - F.lag("conflict_events").over(vintage_window)
        ).alias("added_events"),
        (F.col("category") != F.lag("category").over(vintage_window)).alias(
            "category_changed"
        ),
    )


def nowcast(events: DataFrame, settled_after_months: int = 3) -> DataFrame:
    """Scale month-end event counts by the late-arrival factor of earlier, settled months."""
    is_on_time = F.col("file_date") <= F.last_day("event_date")
    monthly = events.groupBy("counterpart", month_start("event_date")).agg(
        F.count_if(is_on_time).alias("known_events"), F.count("*").alias("final_events")
    )
    settled_window = (
        Window.partitionBy("counterpart")
        .orderBy(month_number("month"))
        .rangeBetween(Window.unboundedPreceding, -settled_after_months)
    )
    growth = F.try_divide(
        F.sum("final_events").over(settled_window),
        F.sum("known_events").over(settled_window),
    )
    with_factor = monthly.withColumn("late_factor", F.coalesce(growth, F.lit(1.0)))
    return with_factor.withColumn(
        "nowcast", F.col("known_events") * F.col("late_factor")
    )


def index_vintages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reproduce the index as of each month end, to show how past values are revised."""
    history = History(spark, data_dir)
    return replay_vintages(history.reports(), history.ledger())


def nowcast_late_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate a month's final event count from the events reported by month end."""
    return nowcast(History(spark, data_dir).events())

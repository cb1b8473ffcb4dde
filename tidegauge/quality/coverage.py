"""Outlet coverage metrics, used to check whether index changes only reflect media coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History, read_table
from tidegauge.functions.dates import month_start
from tidegauge.functions.parsing import parse_day, parse_number
from tidegauge.functions.text import outlet_of
from tidegauge.operators.events import event_key
from tidegauge.operators.filters import (
    keep_reports,
    passes_filters_through,
    with_filter_progress,
)
from tidegauge.operators.index import normalise, per_100k, rebase, roll_up
from tidegauge.operators.skew import with_lookup
from tidegauge.runtime import materialise
from tidegauge.settings import (
    DEFAULT_FILTERS,
    DEFAULT_INDEX,
    FilterSettings,
    IndexSettings,
)

# 2 ** 13 HyperLogLog registers give a distinct count with a standard error of about 1.2%.
SKETCH_BITS = 13


def _outlet() -> Column:
    return outlet_of(F.col("source_url")).alias("outlet")


def outlet_concentration(filtered_reports: DataFrame) -> DataFrame:
    """Compute the outlet concentration of filtered reports and their events per event month."""
    reports_with_outlet = filtered_reports.select(
        month_start(parse_day(F.col("sqldate"))), _outlet(), event_key().alias("event")
    ).filter("outlet IS NOT NULL")
    # The grouping sets produce one row per outlet (null event) and one per event (null outlet).
    grouped_counts = (
        reports_with_outlet.withColumn("outlet_hash", F.xxhash64("outlet"))
        .groupingSets(
            [["month", "outlet"], ["month", "event"]], "month", "outlet", "event"
        )
        .agg(
            F.count("*").alias("rows"),
            (F.min("outlet_hash") == F.max("outlet_hash")).alias("has_one_outlet"),
        )
    )
    is_outlet = F.isnotnull("outlet")
    outlet_rows = F.when(is_outlet, F.col("rows"))
    total_reports = F.sum(outlet_rows)
    return grouped_counts.groupBy("month").agg(
        total_reports.alias("reports"),
        F.count("outlet").alias("outlets"),
        F.min_by("outlet", F.when(is_outlet, F.struct(-outlet_rows, "outlet"))).alias(
            "top_outlet"
        ),
        (F.max(outlet_rows) / total_reports).alias("top_share"),
        (F.sum(outlet_rows**2) / total_reports**2).alias("concentration"),
        F.count("event").alias("events"),
        F.count_if(~is_outlet & F.col("has_one_outlet")).alias("single_outlet_events"),
    )


def panel_rates(
    feed: DataFrame,
    min_presence: float = 0.75,
    filters: FilterSettings = DEFAULT_FILTERS,
) -> DataFrame:
    """Compute monthly event rates for a fixed panel of outlets and for the full feed.

    The panel contains the outlets present in at least the `min_presence` fraction of all months.
    """
    is_event = passes_filters_through() & parse_number(F.col("goldstein")).isNotNull()
    event = F.when(is_event, event_key()).alias("event")
    grouped = with_filter_progress(feed, filters).groupBy(
        month_start("file_date"), _outlet(), event
    )
    report_counts = materialise(grouped.count(), "outlet-months")

    total_months = report_counts.agg(F.size(F.collect_set("month"))).scalar()
    months_present = F.count("outlet").over(Window.partitionBy("outlet"))
    outlet_months = (
        report_counts.groupBy("month", "outlet")
        .agg(F.sum("count").alias("rows"))
        .withColumn("in_panel", months_present >= min_presence * total_months)
    )
    volumes = outlet_months.groupBy("month").agg(
        F.count_if("in_panel").alias("panel_outlets"),
        F.sum(F.when(F.col("in_panel"), F.col("rows")).otherwise(0)).alias(
            "panel_total"
        ),
        F.sum("rows").alias("feed_total"),
    )

    panel = outlet_months.filter("in_panel").select("outlet", "in_panel").distinct()
    event_outlets = with_lookup(
        report_counts.filter("event IS NOT NULL"), panel, "outlet", spread_by="event"
    )
    event_counts = (
        event_outlets.groupBy("event")
        .agg(F.bool_or("in_panel").alias("in_panel"))
        .groupBy(month_start(parse_day(F.col("event.sqldate"))))
        .agg(
            F.count_if("in_panel").alias("panel_events"),
            F.count("*").alias("feed_events"),
        )
    )
    return (
        volumes.join(F.broadcast(event_counts), "month", "left")
        .fillna(0)
        .select(
            "month",
            "panel_outlets",
            "panel_total",
            "panel_events",
            per_100k("panel_events", "panel_total").alias("panel_per_100k"),
            per_100k("feed_events", "feed_total").alias("feed_per_100k"),
        )
    )


def compare_counting_methods(
    events: DataFrame, volume: DataFrame, settings: IndexSettings = DEFAULT_INDEX
) -> DataFrame:
    """Compute rebased monthly rates of merged events, raw reports and mentions."""
    extra_aggs = [
        F.sum("reports").alias("reports"),
        F.max("reports").alias("top_reports"),
    ]
    monthly = normalise(roll_up(events, extra=extra_aggs), volume).withColumnsRenamed(
        {"conflict_events": "events", "total_mentions": "mentions"}
    )
    count_columns = ("events", "reports", "mentions")
    is_base_year = F.year("month") == settings.base_year
    return monthly.select(
        "month",
        *count_columns,
        *(
            rebase(per_100k(name, "feed_total"), is_base_year).alias(f"idx_{name}")
            for name in count_columns
        ),
        F.try_divide("top_reports", "reports").alias("top_event_share"),
    )


def estimate_distinct_coverage(feed: DataFrame) -> DataFrame:
    """Estimate distinct articles, outlets and places per actor country and month.

    HyperLogLog sketches are fixed-size and mergeable, so the cumulative outlet count needs no
    second pass.
    """

    def hll_sketch(name: str) -> Column:
        return F.hll_sketch_agg(name, SKETCH_BITS)

    reports_with_actor = feed.filter("a1_country IS NOT NULL").withColumn(
        "outlet", _outlet()
    )
    hashed = reports_with_actor.withColumns(
        {
            name: F.when(F.isnotnull(name), F.xxhash64(name))
            for name in ("source_url", "outlet", "action_geo")
        }
    )
    monthly = hashed.groupBy("a1_country", month_start("file_date")).agg(
        F.count("*").alias("feed_rows"),
        F.hll_sketch_estimate(hll_sketch("source_url")).alias("articles"),
        hll_sketch("outlet").alias("outlets"),
        F.hll_sketch_estimate(hll_sketch("action_geo")).alias("places"),
    )
    cumulative_sketch = F.hll_union_agg("outlets").over(
        Window.partitionBy("a1_country").orderBy("month")
    )
    return monthly.withColumns(
        {
            "outlets": F.hll_sketch_estimate("outlets"),
            "outlets_to_date": F.hll_sketch_estimate(cumulative_sketch),
        }
    )


def outlet_dependence(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how much each month's events depend on a few news outlets."""
    return outlet_concentration(
        keep_reports(read_table(spark, data_dir, "feed_reports"))
    )


def fixed_panel_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recompute the event rate over a fixed panel of outlets to control for source changes."""
    return panel_rates(read_table(spark, data_dir, "feed_reports"))


def merge_effect(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Distinguish an increase in incidents from increased coverage of the same incidents."""
    history = History(spark, data_dir)
    return compare_counting_methods(history.events(), history.monthly_volume())


def approx_distinct_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct articles, outlets and places in the feed to track coverage growth."""
    return estimate_distinct_coverage(read_table(spark, data_dir, "feed_reports"))

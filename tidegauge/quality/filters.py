"""Diagnostics on what the ingest filters keep and miss. Review these before changing a filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, read_table
from tidegauge.frames import with_pushdown_barrier
from tidegauge.functions.text import contains_any, loosen
from tidegauge.operators.events import event_key
from tidegauge.operators.filters import (
    FILTER_STAGES,
    is_hostile,
    filter_keyword_candidates,
    passes_filters_through,
    with_filter_progress,
)
from tidegauge.operators.skew import with_group_totals
from tidegauge.runtime import materialise
from tidegauge.settings import DEFAULT_FILTERS, FilterSettings


def compute_filter_funnel(
    feed: DataFrame, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Count the rows left after each filter stage and the newly reported events per file date."""
    # Dropped rows have a null event key, so partial aggregation reduces them to a few counts per
    # day before the shuffle.
    event = F.when(passes_filters_through(), event_key()).alias("event")
    stage_counts = (
        with_filter_progress(feed, filters)
        .groupBy("file_date", "tests_passed", event)
        .count()
    )
    first_seen_date = F.min("file_date").over(Window.partitionBy("event"))
    flagged_counts = stage_counts.withColumn(
        "is_new", F.isnotnull("event") & (F.col("file_date") == first_seen_date)
    )
    row_count = F.col("count")
    return flagged_counts.groupBy("file_date").agg(
        F.sum(row_count).alias("feed_rows"),
        *(
            F.sum(F.when(passes_filters_through(stage), row_count).otherwise(0)).alias(
                f"after_{stage}"
            )
            for stage in FILTER_STAGES
        ),
        F.count_if("is_new").alias("new_events"),
    )


def find_keyword_matches(
    feed: DataFrame, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Return one row per filtered report and matching `keyword`, with an `is_sole_keyword` flag."""
    keyword_matches = (
        F.when(F.contains("text", F.lit(keyword.lower())), keyword)
        for keyword in dict.fromkeys(filters.keywords)
    )
    null_element_array = F.array(F.lit(None).cast("string"))
    candidates = with_pushdown_barrier(
        filter_keyword_candidates(feed, filters),
        found=F.array_except(F.array(*keyword_matches), null_element_array),
    )
    flagged_reports = candidates.withColumn("is_sole_keyword", F.size("found") == 1)
    return flagged_reports.withColumn("keyword", F.explode("found")).drop(
        "text", "found"
    )


def build_keyword_table(
    spark: SparkSession, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Return the keywords as a DataFrame, so that results can include keywords with no matches."""
    keywords = F.lit(list(filters.keywords)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(keywords).alias("keyword"))


def measure_keyword_impact(
    feed: DataFrame, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Count the filtered reports each keyword matches and the events no other keyword matches."""
    lowercase_keyword = F.lower("keyword")
    count_aggs = {
        "matches": F.count("*"),
        "in_place": F.count_if(F.lower("action_geo").contains(lowercase_keyword)),
        "in_url": F.count_if(F.lower("source_url").contains(lowercase_keyword)),
        "sole_matches": F.count_if("is_sole_keyword"),
    }
    event_keyword_counts = (
        find_keyword_matches(feed, filters)
        .groupBy(event_key().alias("event"), "keyword")
        .agg(*(agg.alias(name) for name, agg in count_aggs.items()))
    )
    is_only_keyword = F.count("*").over(Window.partitionBy("event")) == 1
    return (
        event_keyword_counts.withColumn("events_lost", is_only_keyword.cast("int"))
        .unionByName(
            build_keyword_table(feed.sparkSession, filters), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy("keyword")
        .agg(*(F.sum(name).alias(name) for name in [*count_aggs, "events_lost"]))
    )


def find_near_misses(
    feed: DataFrame, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Find dropped reports that contain a keyword with different separators, as in a URL slug.

    `new_event` is true if no report of the same event passes the filters.
    """
    text = F.col("text")
    loose_text = F.col("loose_text")
    candidates = with_pushdown_barrier(
        filter_keyword_candidates(feed, filters),
        loose_text=F.when(~contains_any(text, filters.keywords), loosen(text)),
    )
    loose_matches = (
        F.when(F.contains(loose_text, loosen(F.lit(keyword.lower()))), keyword)
        for keyword in sorted(filters.keywords)
    )
    flagged_reports = candidates.select(
        "row_seq",
        "file_date",
        event_key().alias("event"),
        loose_text.isNotNull().alias("is_dropped"),
        F.coalesce(*loose_matches, F.lit(None).cast("string")).alias("keyword"),
    )
    event_aggs = {"new_event": F.bool_and("is_dropped")}
    enriched_reports = with_group_totals(
        materialise(flagged_reports, "near-misses"),
        "event",
        event_aggs,
        spread_by="row_seq",
    )
    near_misses = enriched_reports.filter("keyword IS NOT NULL")
    return near_misses.select("row_seq", "file_date", "keyword", "new_event")


def find_frequent_places(
    feed: DataFrame,
    share_denominator: int = 200,
    filters: FilterSettings = DEFAULT_FILTERS,
) -> DataFrame:
    """Find places named in at least 1 / `share_denominator` of a year's located hostile reports."""
    located_reports = feed.filter(is_hostile(filters) & F.isnotnull("action_geo"))
    place_counts = located_reports.groupBy(
        F.year("file_date").alias("file_year"), "action_geo"
    ).agg(F.count("*").alias("reports"))
    yearly_totals = place_counts.groupBy("file_year").agg(
        F.sum("reports").alias("year_reports")
    )
    return (
        place_counts.join(F.broadcast(yearly_totals), "file_year")
        .filter(F.col("reports") * share_denominator >= F.col("year_reports"))
        .withColumn("watched", contains_any(F.lower("action_geo"), filters.keywords))
        .drop("year_reports")
    )


def filter_funnel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report daily counts of rows passing each filter stage and of new events."""
    return compute_filter_funnel(read_table(spark, data_dir, "feed_reports"))


def keyword_yield(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each keyword's matches and the events that would be lost without it."""
    return measure_keyword_impact(read_table(spark, data_dir, "feed_reports"))


def missed_keyword_reports(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find reports dropped only because a keyword appears with different word separators."""
    return find_near_misses(read_table(spark, data_dir, "feed_reports"))


def frequent_hostile_places(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the most frequent places in each year's hostile reports and flag keyword matches."""
    return find_frequent_places(read_table(spark, data_dir, "feed_reports"))

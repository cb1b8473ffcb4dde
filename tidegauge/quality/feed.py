"""Data profiling for the full feed: field quality, daily volume, report lag and mention counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, read_table
from tidegauge.functions.dates import month_start
from tidegauge.functions.parsing import (
    is_country_code,
    parse_day,
    parse_mentions,
    parse_number,
)
from tidegauge.functions.text import is_web_url
from tidegauge.operators.calendar import fill_days
from tidegauge.operators.events import event_key
from tidegauge.operators.filters import (
    passes_filters_through,
    report_lag,
    with_filter_progress,
)
from tidegauge.schemas import REPORT_FIELDS
from tidegauge.settings import DEFAULT_FILTERS, FilterSettings
from tidegauge.vocabulary import ROOT_CODES

# Inclusive upper bound of each report lag bucket, in days.
LAG_BUCKETS = {"future": -1, "same_day": 0, "week": 7, "month": 30, "two_months": 60}

MENTION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _is_valid(field: Column, value: Column) -> Column:
    number = parse_number(value)
    rules = {
        "sqldate": parse_day(value).isNotNull(),
        "a1_country": is_country_code(value),
        "a2_country": is_country_code(value),
        "event_code": value.rlike(r"^[0-9]{3,4}\z"),
        "root_code": value.isin(*ROOT_CODES),
        "goldstein": F.abs(number) <= 10,
        "num_mentions": (number >= 1) & (F.rint(number) == number),
        "action_geo": F.lit(True),
        "action_lat": F.abs(number) <= 90,
        "action_long": F.abs(number) <= 180,
        "source_url": is_web_url(value),
    }
    return F.coalesce(
        *(F.when(field == name, rule) for name, rule in rules.items()), F.lit(False)
    )


def profile_fields(feed: DataFrame) -> DataFrame:
    """Count null, invalid and distinct values per field and month.

    Values are aggregated first, so each distinct value is validated once rather than per row.
    """
    unpivoted = feed.select(month_start("file_date"), *REPORT_FIELDS).unpivot(
        "month", list(REPORT_FIELDS), "field", "value"
    )
    value, row_count = F.col("value"), F.col("count")
    is_invalid = value.isNotNull() & ~_is_valid(F.col("field"), value)
    value_counts = unpivoted.groupBy("month", "field", "value").count()
    return value_counts.groupBy("month", "field").agg(
        F.sum(row_count).alias("feed_rows"),
        F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_values"),
        F.sum(F.when(is_invalid, row_count).otherwise(0)).alias("invalid_values"),
        F.count(value).alias("distinct_values"),
    )


def flag_volume_anomalies(
    feed: DataFrame, lookback_weeks: int = 8, min_weeks: int = 4
) -> DataFrame:
    """Compare each day's row count with the median for the same weekday in preceding weeks."""
    daily_counts = feed.groupBy("file_date").agg(F.count("*").alias("feed_rows"))
    weekday_window = Window.partitionBy(F.weekday("file_date")).orderBy("file_date")
    lookback_window = weekday_window.rowsBetween(-lookback_weeks, -1)
    row_count = F.col("feed_rows")
    baseline = F.col("usual_rows")
    median = F.when(
        F.count(row_count).over(lookback_window) >= min_weeks,
        F.percentile(row_count, 0.5).over(lookback_window),
    )
    flag = (
        F.when(row_count.isNull(), "absent")
        .when(baseline.isNull(), "unknown")
        .when(row_count < baseline / 2, "low")
        .when(row_count > baseline * 2, "high")
        .otherwise("normal")
    )
    days = fill_days(daily_counts, "file_date").withColumn("usual_rows", median)
    return days.withColumn("flag", flag).fillna({"feed_rows": 0})


def profile_lag(
    feed: DataFrame, filters: FilterSettings = DEFAULT_FILTERS
) -> DataFrame:
    """Count rows per month and lag bucket, and those passing all filters except the lag filter."""
    lag = F.col("lag")
    lag_bucket = F.when(lag.isNull(), "invalid")
    for name, max_lag in LAG_BUCKETS.items():
        lag_bucket = lag_bucket.when(lag <= max_lag, name)
    reports_with_lag = with_filter_progress(feed, filters).withColumn(
        "lag", report_lag()
    )
    grouped = reports_with_lag.groupBy(
        month_start("file_date"),
        lag_bucket.otherwise("older").alias("lag_band"),
        F.when(passes_filters_through("keyword"), event_key()).alias("event"),
    )
    row_count = F.col("count")
    monthly_total = F.sum(F.sum(row_count)).over(Window.partitionBy("month"))
    return (
        grouped.count()
        .groupBy("month", "lag_band")
        .agg(
            F.sum(row_count).alias("feed_rows"),
            (F.sum(row_count) / monthly_total).alias("share"),
            F.sum(F.when(F.isnotnull("event"), row_count).otherwise(0)).alias(
                "watched_rows"
            ),
            F.count("event").alias("watched_events"),
        )
    )


def mention_quantiles(feed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate mention quantiles per month and root code, with rank error up to 1 / `accuracy`."""
    valid_reports = feed.filter(F.col("root_code").isin(*ROOT_CODES))
    mentions = valid_reports.withColumn(
        "mentions", parse_mentions(F.col("num_mentions"))
    )
    quantiles = F.percentile_approx(
        "mentions", list(MENTION_QUANTILES.values()), accuracy
    )
    return mentions.groupBy(month_start("file_date"), "root_code").agg(
        F.count("*").alias("reports"),
        F.max("mentions").alias("max_mentions"),
        *(quantiles[i].alias(name) for i, name in enumerate(MENTION_QUANTILES)),
    )


def feed_quality_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Track nulls, invalid values and cardinality by month to detect schema or coding drift."""
    return profile_fields(read_table(spark, data_dir, "feed_reports"))


def feed_volume_anomalies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag missing, truncated and oversized daily files, which distort the index's denominator."""
    return flag_volume_anomalies(read_table(spark, data_dir, "feed_reports"))


def report_lag_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Show how late reports arrive and how many the lag filter drops."""
    return profile_lag(read_table(spark, data_dir, "feed_reports"))


def approx_mention_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the median and upper percentiles of mention counts per root code and month."""
    return mention_quantiles(read_table(spark, data_dir, "feed_reports"))

"""Time series analysis of counterpart rates: bursts, change points and lead-lag correlation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History
from tidegauge.operators.calendar import series_as_array
from tidegauge.operators.index import per_100k
from tidegauge.plans.variants import counterpart_index
from tidegauge.runtime import materialise, register_pickle_by_value

register_pickle_by_value(__name__)


def compute_daily_rates(events: DataFrame, daily_volume: DataFrame) -> DataFrame:
    """Compute `events` and `rate` per counterpart for every day with volume, even without events.

    Days that have events but no volume are also included, with a null rate.
    """
    days = series_as_array(
        daily_volume.filter("volume > 0").withColumnRenamed("day", "event_date")
    )
    date_spine = (
        events.select("counterpart").distinct().select("counterpart", F.inline(days))
    )
    event_dates = events.select("counterpart", "event_date")
    daily = (
        date_spine.unionByName(event_dates, allowMissingColumns=True)
        .groupBy("counterpart", "event_date")
        .agg(
            F.count_if(F.isnull("volume")).alias("events"),
            F.max("volume").alias("volume"),
        )
    )
    return daily.withColumn("rate", per_100k("events", "volume")).drop("volume")


def find_bursts(
    rates: DataFrame,
    baseline_days: int = 28,
    min_events: int = 3,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return days whose rate has a high z-score against the preceding days with volume."""
    window = (
        Window.partitionBy("counterpart")
        .orderBy("event_date")
        .rowsBetween(-baseline_days, -1)
    )
    rate = F.col("rate")
    baseline = F.avg(rate).over(window)
    has_history = F.count(rate).over(window) == baseline_days
    varies = F.min(rate).over(window) < F.max(rate).over(window)
    z_score = F.when(
        has_history & varies, (rate - baseline) / F.stddev_samp(rate).over(window)
    )
    scored = rates.filter(rate.isNotNull()).withColumns(
        {"baseline": baseline, "z_score": z_score}
    )
    return scored.filter(
        (F.col("events") >= min_events) & (F.col("z_score") >= min_z_score)
    )


def _explode_lags(rates: DataFrame, min_lag: int, max_lag: int) -> DataFrame:
    """Explode each row over a range of `lag_days`, adding the shifted date as `other_day`."""
    lagged = rates.withColumn(
        "lag_days", F.explode(F.sequence(F.lit(min_lag), F.lit(max_lag)))
    )
    return lagged.withColumn("other_day", F.date_add("event_date", "lag_days"))


def correlate_with_lag(rates: DataFrame, max_lag_days: int = 14) -> DataFrame:
    """Compute the lagged Pearson correlation of daily rates for each pair of counterparts.

    Means and standard deviations depend on one counterpart only. The self-join is needed just for
    the sum of products, and only on days when both sides have events.
    """
    rates = materialise(rates, "daily-rates")
    days = rates.selectExpr(
        "event_date AS other_day", "rate IS NOT NULL AS has_volume"
    ).distinct()
    matched = F.when(F.col("has_volume"), F.col("rate"))
    lag_stats = (
        _explode_lags(rates, -max_lag_days, max_lag_days)
        .join(F.broadcast(days), "other_day", "left")
        .groupBy("counterpart", "lag_days")
        .agg(
            F.count(matched).alias("matched_days"),
            F.avg(matched).alias("mean"),
            F.when(F.min(matched) < F.max(matched), F.stddev_pop(matched)).alias(
                "spread"
            ),
        )
    )
    leaders = lag_stats.selectExpr(
        "counterpart AS leader",
        "lag_days",
        "matched_days",
        "struct(mean, spread) AS ahead",
    )
    followers = lag_stats.selectExpr(
        "counterpart AS follower",
        "-lag_days AS lag_days",
        "struct(mean, spread) AS behind",
    )

    active = rates.filter("rate > 0")
    follower_rates = active.selectExpr(
        "counterpart AS follower", "event_date AS other_day", "rate AS later"
    )
    products = (
        _explode_lags(active, 0, max_lag_days)
        .join(follower_rates, "other_day")
        .groupBy(F.col("counterpart").alias("leader"), "follower", "lag_days")
        .agg(F.sum(F.col("rate") * F.col("later")).alias("products"))
    )

    covariance = F.expr(
        "coalesce(products, 0D) / matched_days - ahead.mean * behind.mean"
    )
    correlation = covariance / (F.col("ahead.spread") * F.col("behind.spread"))
    pairs = leaders.join(followers, "lag_days").filter(
        "lag_days >= 0 AND leader <> follower"
    )
    return pairs.join(products, ["leader", "follower", "lag_days"], "left").select(
        "leader",
        "follower",
        "lag_days",
        "matched_days",
        F.when(F.col("matched_days") >= 3, correlation).alias("correlation"),
    )


def find_optimal_segments(values: np.ndarray) -> np.ndarray:
    """Return the start index of each value's segment in the minimum-cost segmentation.

    A segment costs its squared error plus a penalty of variance times log n. The optimum is found
    by dynamic programming (Jackson et al., 2005).
    """
    count = len(values)
    starts = np.zeros(count, dtype=np.int64)
    if np.ptp(values) == 0:
        return starts
    penalty = values.var() * np.log(count)
    sums = np.concatenate([[0.0], np.cumsum(values - values.mean())])
    # The sum of squares is the same for every segmentation, so it is omitted from the cost.
    cost = np.zeros(count + 1)
    last_start = np.zeros(count + 1, dtype=np.int64)
    for end in range(1, count + 1):
        candidates = (
            cost[:end] + penalty - (sums[end] - sums[:end]) ** 2 / np.arange(end, 0, -1)
        )
        cost[end], last_start[end] = candidates.min(), candidates.argmin()
    end = count
    while end:
        starts[last_start[end] : end] = last_start[end]
        end = last_start[end]
    return starts


def _with_segments(series: pd.DataFrame) -> pd.DataFrame:
    ordered = series.sort_values("month")
    return ordered.assign(segment=find_optimal_segments(ordered["rate"].to_numpy()))


def find_steady_periods(monthly: DataFrame) -> DataFrame:
    """Segment each counterpart's `weighted_per_100k` into periods with a stable mean."""
    series = monthly.selectExpr("counterpart", "month", "weighted_per_100k AS rate")
    segmented = series.groupBy("counterpart").applyInPandas(
        _with_segments, "counterpart STRING, month DATE, rate DOUBLE, segment BIGINT"
    )
    periods = segmented.groupBy("counterpart", "segment").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("*").alias("months"),
        F.avg("rate").alias("mean_rate"),
    )
    return periods.drop("segment")


def burst_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag the days on which a counterpart's event rate spikes above its rolling baseline."""
    history = History(spark, data_dir)
    return find_bursts(compute_daily_rates(history.events(), history.daily_volume()))


def counterpart_lead_lag(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure the lead-lag correlation between counterparts' hostile event rates."""
    history = History(spark, data_dir)
    return correlate_with_lag(
        compute_daily_rates(history.events(), history.daily_volume())
    )


def index_changepoints(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Segment each counterpart's monthly severity rate at its change points."""
    return find_steady_periods(counterpart_index(spark, data_dir))

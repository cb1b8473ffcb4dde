"""Forecast next month's rate per counterpart and next week's risk of violence per country pair.

Both use only point-in-time data, so their past predictions form a backtest without leakage.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, read_table
from tidegauge.models.logistic import with_predicted_probability
from tidegauge.operators.events import (
    COUNTRY_PAIR,
    merge_into_events,
    with_country_pair,
    filter_worldwide_reports,
)
from tidegauge.plans.variants import counterpart_index
from tidegauge.runtime import materialise, register_pickle_by_value
from tidegauge.vocabulary import VIOLENT_CODES

register_pickle_by_value(__name__)

SMOOTHING_FACTORS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
FIRST_SCORED_WEEK = date(2025, 6, 30)
LOOKBACK_WEEKS = (1, 4, 13, 26)


def compute_smoothed_forecasts(values: np.ndarray) -> np.ndarray:
    """Return the one-step-ahead exponential smoothing forecast after each value.

    Each forecast uses the smoothing factor with the lowest cumulative absolute error so far.
    """
    series = pd.Series(values)
    levels = np.column_stack(
        [series.ewm(alpha=factor, adjust=False).mean() for factor in SMOOTHING_FACTORS]
    )
    errors = np.abs(values[1:, None] - levels[:-1]).cumsum(axis=0)
    best_indices = np.concatenate([[0], errors.argmin(axis=1)])
    return levels[np.arange(len(values)), best_indices]


def _with_next_forecast(series: pd.DataFrame) -> pd.DataFrame:
    ordered = series.sort_values("month")
    return ordered.assign(
        forecast=compute_smoothed_forecasts(ordered["rate"].to_numpy())
    )


def forecast_rates(monthly: DataFrame, min_history: int = 24) -> DataFrame:
    """Forecast `weighted_per_100k` for each month with enough history, and for the next month.

    `naive` is the baseline forecast, which repeats the previous month's rate.
    """
    series = monthly.selectExpr("counterpart", "month", "weighted_per_100k AS rate")
    forecasts = series.groupBy("counterpart").applyInPandas(
        _with_next_forecast,
        "counterpart STRING, month DATE, rate DOUBLE, forecast DOUBLE",
    )
    month_window = Window.partitionBy("counterpart").orderBy("month")
    with_targets = forecasts.withColumns(
        {
            "history": F.row_number().over(month_window),
            "target": F.coalesce(
                F.lead("month").over(month_window), F.add_months("month", 1)
            ),
            "actual": F.lead("rate").over(month_window),
        }
    )
    return with_targets.filter(F.col("history") >= min_history).selectExpr(
        "counterpart", "target AS month", "actual", "rate AS naive", "forecast"
    )


def _weekly_counts(feed: DataFrame, first_scored_week: date) -> DataFrame:
    """Count events per country pair and week, by first report date and by first score date.

    An event belongs to the week of its first report (`events`, `violent`), but only counts once a
    report gives it a score, which may be later. To avoid look-ahead leakage, `seen` and
    `seen_violent` count it in that later week, and `trainable` and `trainable_violent` exclude it
    if it had no score at the training cutoff.
    """
    first_scored = F.min(F.when(F.isnotnull("goldstein"), F.col("file_date"))).alias(
        "scored_on"
    )
    events = with_country_pair(
        merge_into_events(filter_worldwide_reports(feed), extra=[first_scored])
    )
    unpivoted = events.filter("scored_on IS NOT NULL").selectExpr(
        "*", "stack(2, file_date, true, scored_on, false) AS (day, is_filing)"
    )
    is_filing = F.col("is_filing")
    is_violent = F.col("root_code").isin(*VIOLENT_CODES)
    is_trainable = is_filing & (F.col("scored_on") < first_scored_week)
    return unpivoted.groupBy(
        *COUNTRY_PAIR, F.trunc("day", "week").alias("week_start")
    ).agg(
        F.count_if(is_filing).alias("events"),
        F.count_if(is_filing & is_violent).alias("violent"),
        F.count_if(~is_filing).alias("seen"),
        F.count_if(~is_filing & is_violent).alias("seen_violent"),
        F.count_if(is_trainable).alias("trainable"),
        F.count_if(is_trainable & is_violent).alias("trainable_violent"),
    )


def _sum_over_weeks(column: str, start: int, end: int) -> Column:
    """Sum `column` per pair from `start` to `end` weeks after the current row's week, inclusive."""
    window = Window.partitionBy(*COUNTRY_PAIR).orderBy(F.unix_date("week_start"))
    return F.coalesce(
        F.sum(column).over(window.rangeBetween(7 * start, 7 * end)), F.lit(0)
    )


def predict_violence(
    feed: DataFrame, first_scored_week: date = FIRST_SCORED_WEEK
) -> DataFrame:
    """Predict next week's probability of assault or fighting for each pair and week with events.

    Scoring starts at `first_scored_week`, a Monday. The model is trained on the weeks whose
    outcome was known by then.
    """
    activity_features = [
        F.log1p(_sum_over_weeks(column, 1 - weeks, 0))
        for column in ("seen", "seen_violent")
        for weeks in LOOKBACK_WEEKS
    ]
    weekly = _weekly_counts(feed, first_scored_week).withColumns(
        {
            "activity": F.array(*activity_features),
            "label": _sum_over_weeks("trainable_violent", 1, 1) > 0,
            "outcome": _sum_over_weeks("violent", 1, 1) > 0,
            "outcome_known_on": F.date_add("week_start", 13),
        }
    )
    active_weeks = materialise(weekly.filter("events > 0"), "weekly-cases").withColumn(
        "features", array_to_vector(F.col("activity"))
    )
    known_on = F.col("outcome_known_on")
    scored = with_predicted_probability(
        active_weeks.filter(F.col("week_start") >= first_scored_week),
        active_weeks.filter((F.col("trainable") > 0) & (known_on < first_scored_week)),
        LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4),
        "risk",
    )
    max_file_date = feed.agg(F.max("file_date")).scalar()
    violent_next = F.when(known_on <= max_file_date, F.col("outcome")).alias(
        "violent_next"
    )
    return scored.select(*COUNTRY_PAIR, "week_start", "events", violent_next, "risk")


def forecast_counterpart_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Forecast each counterpart's severity rate one month ahead, with a backtest."""
    return forecast_rates(counterpart_index(spark, data_dir))


def escalation_risk(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict next week's risk of violence for each active country pair."""
    return predict_violence(read_table(spark, data_dir, "feed_reports"))

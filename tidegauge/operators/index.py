"""Build a monthly, volume-normalised, base-100 index from scored events.

Every step takes `series`, the key columns that identify separate indices. With none there is one
index; with ("counterpart",) each counterpart gets its own baselines, smoothing and thresholds from
the same plan. The monthly rollup is the last step whose input grows with the feed. All later
windows see one row per month of one series and share a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import month_start
from tidegauge.operators.calendar import fill_months
from tidegauge.settings import DEFAULT_INDEX, IndexSettings
from tidegauge.vocabulary import CATEGORIES, HOSTILE_CODES, ROOT_CODES

# The three components and the columns that hold their weights, in the order of `Weights`.
COMPONENTS = ("idx_weighted", "idx_count", "idx_goldstein")
WEIGHT_COLUMNS = ("w_weighted", "w_count", "w_goldstein")
THRESHOLD_COLUMNS = ("p25", "p75", "p90")
CODE_PREFIX = "code_"
CODE_COLUMNS = {code: CODE_PREFIX + code for code in HOSTILE_CODES}

# Index values are of the order of 100. Differences below this tolerance are floating-point error
# from summation order, and must not put equal values on different sides of a threshold.
_EQUALITY_TOLERANCE = 1e-9


def per_100k(amount_col: str, volume_col: str) -> Column:
    """Return the rate per 100,000 feed rows, or null if the volume is zero or null."""
    return F.try_divide(F.col(amount_col) * 100_000.0, volume_col)


def code_columns(root_codes: Sequence[str]) -> dict[str, str]:
    """Map each hostile code, and each other valid code in `root_codes`, to its output column."""
    codes = {*HOSTILE_CODES, *set(root_codes).intersection(ROOT_CODES)}
    return {code: CODE_PREFIX + code for code in sorted(codes)}


def code_counts() -> list[Column]:
    """Return aggregate expressions that count events by hostile root code."""
    return [
        F.expr(f"count_if(root_code = '{code}') AS {name}")
        for code, name in CODE_COLUMNS.items()
    ]


def roll_up(
    events: DataFrame, series: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate events by series and event month. `extra` adds counts or sums."""
    return events.groupBy(*series, month_start("event_date")).agg(
        F.count("*").alias("conflict_events"),
        F.sum("severity").alias("weighted_events"),
        F.avg("goldstein").alias("avg_goldstein"),
        F.sum("num_mentions").alias("total_mentions"),
        *extra,
    )


def combine_rollups(rollups: DataFrame, series: Sequence[str] = ()) -> DataFrame:
    """Re-aggregate the results of a finer-grained `roll_up` into one row per series and month."""
    count = F.sum("conflict_events")
    return rollups.groupBy(*series, "month").agg(
        count.alias("conflict_events"),
        F.sum("weighted_events").alias("weighted_events"),
        (F.sum(F.col("avg_goldstein") * F.col("conflict_events")) / count).alias(
            "avg_goldstein"
        ),
        F.sum("total_mentions").alias("total_mentions"),
    )


def normalise(
    monthly: DataFrame, volume: DataFrame, series: Sequence[str] = ()
) -> DataFrame:
    """Fill months with no events, keep the months with feed volume and convert totals to rates.

    A month with no events has zero totals and a null mean. All series share `volume`, unless it
    also contains the series columns.
    """
    total_cols = [
        name
        for name in monthly.columns
        if name not in (*series, "month", "avg_goldstein")
    ]
    join_keys = [name for name in series if name in volume.columns]
    return with_rates(
        with_volume(
            fill_months(monthly, series).fillna(0, total_cols), volume, join_keys
        )
    )


def with_volume(
    monthly: DataFrame, volume: DataFrame, series: Sequence[str] = ()
) -> DataFrame:
    """Join `feed_total` (one row per series and month) and drop months with no feed volume."""
    return monthly.join(
        F.broadcast(volume.filter("feed_total > 0")), [*series, "month"]
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Add the three measures behind the components. In each, higher means more hostile."""
    return totals.withColumns(
        {
            "events_per_100k": per_100k("conflict_events", "feed_total"),
            "weighted_per_100k": per_100k("weighted_events", "feed_total"),
            "goldstein_inv": -F.col("avg_goldstein"),
        }
    )


def rebase(
    measure: Column, in_base_period: Column, series: Sequence[str] = ()
) -> Column:
    """Scale a measure so that its rows in the base period average 100.

    If the base period mean is null or zero, fall back to the mean of the whole series. If that is
    also null or zero, the result is null.
    """
    series_window = Window.partitionBy(*series)
    zero = F.lit(0.0)
    baseline = F.coalesce(
        F.nullif(F.avg(F.when(in_base_period, measure)).over(series_window), zero),
        F.nullif(F.avg(measure).over(series_window), zero),
    )
    return measure * 100 / baseline


def weighted_sum(
    components: Sequence[Column], weights: Sequence[Column | float]
) -> Column:
    """Return the index value, which is null if any component is null, even with zero weight."""
    first, second, third = (
        value * weight for value, weight in zip(components, weights, strict=True)
    )
    return first + second + third


def with_index_value(
    rates: DataFrame,
    in_base_period: Column,
    settings: IndexSettings = DEFAULT_INDEX,
    series: Sequence[str] = (),
) -> DataFrame:
    """Add the three rebased components and their weighted sum, `index_value`."""
    components = rates.withColumns(
        {
            "idx_count": rebase(F.col("events_per_100k"), in_base_period, series),
            "idx_weighted": rebase(F.col("weighted_per_100k"), in_base_period, series),
            "idx_goldstein": rebase(F.col("goldstein_inv"), in_base_period, series),
        }
    )
    value = weighted_sum(
        [F.col(name) for name in COMPONENTS], astuple(settings.weights)
    )
    return components.withColumn("index_value", value)


def category_thresholds(
    value_col: str, settings: IndexSettings = DEFAULT_INDEX
) -> Column:
    """Aggregate a column into an array of the three exact quantiles that separate categories."""
    return F.percentile(
        value_col, [float(quantile) for quantile in settings.cut_quantiles]
    )


def categorise(
    value: Column, thresholds: Sequence[Column], settings: IndexSettings = DEFAULT_INDEX
) -> Column:
    """Return the category of a value. A value equal to a threshold gets the higher category."""
    category = F.when(value.isNull(), settings.null_category)
    for name, threshold in zip(CATEGORIES, thresholds):
        category = category.when(value < threshold - _EQUALITY_TOLERANCE, name)
    return category.otherwise(CATEGORIES[-1])


def build_index_from_rates(
    rates: DataFrame,
    settings: IndexSettings = DEFAULT_INDEX,
    series: Sequence[str] = (),
    base_year: Column | None = None,
) -> DataFrame:
    """Rebase, combine, smooth and categorise monthly rates.

    The smoothing window counts rows rather than calendar months, and categories are based on the
    unsmoothed value. `base_year` lets each series have its own base year.
    """
    in_base_period = F.year("month") == (
        settings.base_year if base_year is None else base_year
    )
    ordered_window = Window.partitionBy(*series).orderBy("month")
    trailing_window = ordered_window.rowsBetween(1 - settings.smoothing_rows, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    smoothed = with_index_value(rates, in_base_period, settings, series).withColumns(
        {
            "index_smooth": F.avg("index_value").over(trailing_window),
            "cuts": category_thresholds("index_value", settings).over(full_window),
        }
    )
    thresholds = [F.get("cuts", position) for position in range(len(THRESHOLD_COLUMNS))]
    category = categorise(F.col("index_value"), thresholds, settings)
    return smoothed.withColumn("category", category).drop("cuts")


def build_index_from_rollup(
    monthly: DataFrame, volume: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Add rates, index and category to monthly totals, with the per-code count columns last."""
    index = build_index_from_rates(normalise(monthly, volume), settings)
    return index.selectExpr(
        *sorted(index.columns, key=lambda name: name.startswith(CODE_PREFIX))
    )


def build_index(
    events: DataFrame, volume: DataFrame, settings: IndexSettings = DEFAULT_INDEX
) -> DataFrame:
    """Build the published monthly table: totals, rates, index, category and counts by code."""
    return build_index_from_rollup(
        roll_up(events, extra=code_counts()), volume, settings
    )


def build_series_indices(
    events: DataFrame,
    volume: DataFrame,
    series: Sequence[str],
    settings: IndexSettings = DEFAULT_INDEX,
    base_year: Column | None = None,
) -> DataFrame:
    """Build a separate index for each value of `series`, all normalised by the same feed volume."""
    rates = normalise(roll_up(events, series), volume, series)
    return build_index_from_rates(rates, settings, series, base_year).select(
        *series,
        "month",
        "conflict_events",
        "feed_total",
        "events_per_100k",
        "weighted_per_100k",
        "idx_count",
        "idx_weighted",
        "idx_goldstein",
        "index_value",
        "index_smooth",
        "category",
    )

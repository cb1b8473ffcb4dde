"""Dashboard tables, computed in batch for any number of view requests.

Each view has its own weights and date range. The index has one row per month, so its history is
sent to each task as one constant array and every view is computed within its own row. Nothing is
joined or grouped by view, so many views sharing the same weights cause no skew.

Index smoothing, category thresholds and the peak always use the full history, so the date range
never changes a month's value or category.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import (
    DataDir,
    History,
    create_job_folder,
    create_empty_state,
    read_table,
)
from tidegauge.frames import repartition_across_cores
from tidegauge.functions.arrays import sorted_quantile, trailing_mean
from tidegauge.operators.calendar import series_as_array, fill_months
from tidegauge.operators.index import (
    CODE_COLUMNS,
    CODE_PREFIX,
    COMPONENTS,
    THRESHOLD_COLUMNS,
    WEIGHT_COLUMNS,
    categorise,
    code_counts,
    roll_up,
    weighted_sum,
    with_volume,
)
from tidegauge.settings import DEFAULT_INDEX, IndexSettings
from tidegauge.sources.published import read_index
from tidegauge.vocabulary import CATEGORIES, CODE_LABELS

STALE_AFTER_DAYS = 45
SLIDER_STEPS = 20

DETAIL_METRICS = (
    "conflict_events",
    "weighted_events",
    "avg_goldstein",
    "events_per_100k",
)

# Display formats: decimal patterns for numbers, and date patterns for months.
NUMBER_FORMATS = {
    "weighted_events": "0.0",
    "avg_goldstein": "0.00",
    "events_per_100k": "0.00",
    "index_value": "0.0",
    "index_smooth": "0.0",
    "latest_smooth": "0.0",
    "delta": "+0.0;-0.0",
    "latest_events": "#,##0",
    "peak_index": "0.0",
}
DATE_FORMATS = dict.fromkeys(
    ("latest_month", "peak_month", "data_from", "data_through"), "MMM yyyy"
)


def _reweight_index(
    weights_df: DataFrame, index: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Normalise each row's weights to sum to 1, and add `history`, `values` and the thresholds."""
    total_weight = F.expr(" + ".join(WEIGHT_COLUMNS))
    divisor = F.when(total_weight == 0, 1.0).otherwise(total_weight)
    weights = [F.col(name) for name in WEIGHT_COLUMNS]

    def compute_index_value(month: Column) -> Column:
        return weighted_sum([month[name] for name in COMPONENTS], weights)

    thresholds = (
        sorted_quantile(F.col("ascending"), quantile)
        for quantile in settings.cut_quantiles
    )
    return (
        weights_df.withColumns({name: F.col(name) / divisor for name in WEIGHT_COLUMNS})
        .withColumn(
            "history",
            series_as_array(index.select("month", *COMPONENTS, *DETAIL_METRICS)),
        )
        .withColumn("values", F.transform("history", compute_index_value))
        .withColumn("ascending", F.sort_array(F.array_compact("values")))
        .withColumns(dict(zip(THRESHOLD_COLUMNS, thresholds)))
    )


def _resolve_view_requests(
    views: DataFrame, index: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Reweight the index for each view, and add the `history` positions within its date range.

    `selected` runs from `first_at` to `last_at` and is null if the range contains no months. If
    either date is null, the full history is selected.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    has_date_range = start.isNotNull() & end.isNotNull()
    months_before_start = F.size(F.filter("history", lambda row: row["month"] < start))
    months_through_end = F.size(F.filter("history", lambda row: row["month"] <= end))
    bounded = _reweight_index(
        repartition_across_cores(views, "view_id"), index, settings
    ).withColumns(
        {
            "first_at": F.when(has_date_range, months_before_start).otherwise(0),
            "last_at": F.when(has_date_range, months_through_end).otherwise(
                F.size("history")
            )
            - 1,
        }
    )
    return bounded.withColumn(
        "selected", F.expr("if(first_at <= last_at, sequence(first_at, last_at), NULL)")
    )


def _select_view_months(
    views: DataFrame, index: DataFrame, settings: IndexSettings
) -> DataFrame:
    return _explode_months(_resolve_view_requests(views, index, settings))


def _explode_months(resolved_views: DataFrame) -> DataFrame:
    """Return one row per view and selected month, with its position in `history` as `at`."""
    months = resolved_views.withColumn("at", F.explode_outer("selected"))
    return months.filter("at IS NOT NULL").withColumn(
        "month", _metric_at("month", F.col("at"))
    )


def _metric_at(name: str, at: Column) -> Column:
    return F.get("history", at)[name].alias(name)


def _smoothed_index_at(at: Column, settings: IndexSettings) -> Column:
    return trailing_mean(partial(F.get, "values"), at, settings.smoothing_rows)


def _category_at(at: Column, settings: IndexSettings) -> Column:
    return categorise(
        F.get("values", at), [F.col(name) for name in THRESHOLD_COLUMNS], settings
    )


def _smooth_component(name: str, settings: IndexSettings) -> Column:
    at, first_at = F.col("at"), F.col("first_at")
    return trailing_mean(
        partial(_metric_at, name), at, settings.smoothing_rows, first_at
    )


def _category_run_starts(settings: IndexSettings) -> Column:
    """Return the selected positions that start a run of consecutive months in one category."""

    def is_run_start(at: Column) -> Column:
        matches_previous = _category_at(at, settings).eqNullSafe(
            _category_at(at - 1, settings)
        )
        return (at == F.col("first_at")) | ~matches_previous

    return F.filter("selected", is_run_start)


def _freshness_columns(stale_after_days: int) -> list[Column]:
    data_through = _metric_at("month", F.size("history") - 1)
    is_stale = F.datediff("as_of", data_through) > stale_after_days
    return [data_through.alias("data_through"), is_stale.alias("stale")]


def _index_columns_at(at: Column, settings: IndexSettings) -> list[Column]:
    return [
        F.get("values", at).alias("index_value"),
        _smoothed_index_at(at, settings).alias("index_smooth"),
        _category_at(at, settings).alias("category"),
    ]


def view_series(
    views: DataFrame, index: DataFrame, settings: IndexSettings = DEFAULT_INDEX
) -> DataFrame:
    """Return each view's reweighted index within its date range, with the category thresholds."""
    months = _select_view_months(views, index, settings)
    return months.select(
        "view_id",
        "month",
        *_index_columns_at(F.col("at"), settings),
        *THRESHOLD_COLUMNS,
    )


def view_headlines(
    views: DataFrame,
    index: DataFrame,
    settings: IndexSettings = DEFAULT_INDEX,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return the headline metrics for each view whose date range contains at least one month."""
    last_selected = F.explode(F.slice("selected", -1, 1))
    resolved_views = _resolve_view_requests(views, index, settings).withColumn(
        "at", last_selected
    )
    latest_at = F.col("at")
    latest_smooth = _smoothed_index_at(latest_at, settings)
    previous_smooth = _smoothed_index_at(
        F.greatest(latest_at - 1, "first_at"), settings
    )
    peak = F.array_max("values")
    peak_at = F.array_position("values", peak).cast("int") - 1
    return resolved_views.select(
        "view_id",
        _metric_at("month", latest_at).alias("latest_month"),
        latest_smooth.alias("latest_smooth"),
        (latest_smooth - previous_smooth).alias("delta"),
        _category_at(latest_at, settings).alias("latest_category"),
        _metric_at("conflict_events", latest_at).alias("latest_events"),
        peak.alias("peak_index"),
        _metric_at("month", peak_at).alias("peak_month"),
        _metric_at("month", F.lit(0)).alias("data_from"),
        *_freshness_columns(stale_after_days),
    )


def view_components(
    views: DataFrame, index: DataFrame, settings: IndexSettings = DEFAULT_INDEX
) -> DataFrame:
    """Return the three weights and components. Unlike the index, smoothing stays in the range."""

    def build_component(name: str, weight_col: str) -> Column:
        smoothed = _smooth_component(name, settings)
        return F.struct(
            F.lit(name).alias("component"),
            F.col(weight_col).alias("weight"),
            smoothed.alias("smoothed"),
        )

    components = F.array(*map(build_component, COMPONENTS, WEIGHT_COLUMNS))
    return _select_view_months(views, index, settings).select(
        "view_id", "month", F.inline(components)
    )


def view_category_runs(
    views: DataFrame, index: DataFrame, settings: IndexSettings = DEFAULT_INDEX
) -> DataFrame:
    """Return same-category runs. Each ends at the next run's start, the last at the range's end."""
    resolved_views = _resolve_view_requests(views, index, settings).withColumn(
        "starts", _category_run_starts(settings)
    )
    runs = resolved_views.select("*", F.posexplode_outer("starts").alias("run", "at"))
    at, last_at = F.col("at"), F.col("last_at")
    next_start = F.get("starts", F.col("run") + 1)
    return runs.filter(at.isNotNull()).select(
        "view_id",
        _metric_at("month", at).alias("run_start"),
        _metric_at("month", F.coalesce(next_start, last_at)).alias("run_end"),
        _category_at(at, settings).alias("category"),
        (F.coalesce(next_start, last_at + 1) - at).cast("bigint").alias("months"),
    )


def view_details(
    views: DataFrame, index: DataFrame, settings: IndexSettings = DEFAULT_INDEX
) -> DataFrame:
    """Return the monthly detail metrics for each view. `row_no` is 1 for the latest month."""
    at = F.col("at")
    return _select_view_months(views, index, settings).select(
        "view_id",
        "month",
        (F.col("last_at") - at + 1).alias("row_no"),
        *(_metric_at(name, at) for name in DETAIL_METRICS),
        *_index_columns_at(at, settings),
    )


def view_overview(
    views: DataFrame,
    index: DataFrame,
    settings: IndexSettings = DEFAULT_INDEX,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Combine the panels' metrics into one row per view and selected month."""
    at = F.col("at")
    coded_events = F.expr(" + ".join(CODE_COLUMNS.values())).alias("events")
    resolved_views = _resolve_view_requests(views, index, settings).withColumn(
        "starts", _category_run_starts(settings)
    )
    run_start = F.array_max(F.filter("starts", lambda start: start <= at))
    return _explode_months(resolved_views).select(
        "view_id",
        "month",
        _metric_at("conflict_events", at),
        *_index_columns_at(at, settings),
        *(
            _smooth_component(name, settings).alias(name.replace("idx_", "smooth_"))
            for name in COMPONENTS
        ),
        _metric_at("month", run_start).alias("run_start"),
        F.get(series_as_array(index.select("month", coded_events)), at)["events"].alias(
            "coded_events"
        ),
        *_freshness_columns(stale_after_days),
    )


def format_for_display(df: DataFrame) -> DataFrame:
    """Format the metrics of `view_details` or `view_headlines` as strings, preserving nulls."""

    def format_column(name: str) -> Column:
        if name in NUMBER_FORMATS:
            return F.call_function(
                "format_number", F.col(name), F.lit(NUMBER_FORMATS[name])
            )
        return (
            F.date_format(name, DATE_FORMATS[name])
            if name in DATE_FORMATS
            else F.col(name)
        )

    return df.select(*(format_column(name).alias(name) for name in df.columns))


def code_series(events: DataFrame, volume: DataFrame) -> DataFrame:
    """Return labelled event counts per index month, for each hostile code that has any events."""
    global_window = Window.partitionBy()
    code_structs = (
        F.struct(
            F.lit(code).alias("root_code"),
            F.lit(CODE_LABELS[code]).alias("label"),
            F.coalesce(name, F.lit(0)).alias("events"),
            (F.max(name).over(global_window) > 0).alias("ever_seen"),
        )
        for code, name in CODE_COLUMNS.items()
    )
    monthly = fill_months(roll_up(events, extra=code_counts())).withColumn(
        "codes", F.array(*code_structs)
    )
    unpivoted = with_volume(monthly, volume).select("month", F.inline_outer("codes"))
    return unpivoted.filter("ever_seen").drop("ever_seen")


def published_code_series(index: DataFrame) -> DataFrame:
    """Derive `code_series` from a published index alone, for each code that has any events."""
    code_cols = [name for name in index.columns if name.startswith(CODE_PREFIX)]

    def build_code_struct(name: str) -> Column:
        code = name.removeprefix(CODE_PREFIX)
        label = F.lit(CODE_LABELS.get(code, code)).alias("label")
        return F.struct(
            F.lit(code).alias("root_code"), label, F.col(name).alias("events")
        )

    unpivoted = index.select(
        "month", F.inline(F.array(*map(build_code_struct, code_cols)))
    )
    ever_seen = F.max("events").over(Window.partitionBy("root_code")) > 0
    return (
        unpivoted.withColumn("ever_seen", ever_seen)
        .filter("ever_seen")
        .drop("ever_seen")
    )


def weight_sensitivity(
    index: DataFrame, settings: IndexSettings = DEFAULT_INDEX, steps: int = SLIDER_STEPS
) -> DataFrame:
    """Summarise each month's index range and category counts over all weight slider settings."""
    num_positions = steps + 1
    # Each base-`num_positions` digit of the id is a slider position. Skip id 0 (all weights zero).
    grid = index.sparkSession.range(1, num_positions ** len(WEIGHT_COLUMNS)).select(
        *(
            (
                F.floor(F.col("id") / num_positions**digit) % num_positions / steps
            ).alias(name)
            for digit, name in enumerate(WEIGHT_COLUMNS)
        )
    )
    grid_values = _reweight_index(grid, index, settings).select(
        "*", F.posexplode_outer("values").alias("at", "value")
    )
    at = F.col("at")
    categorised = grid_values.filter(at.isNotNull()).select(
        _metric_at("month", at), "value", _category_at(at, settings).alias("category")
    )
    return categorised.groupBy("month").agg(
        F.min("value").alias("min_index"),
        F.avg("value").alias("mean_index"),
        F.max("value").alias("max_index"),
        *(
            F.count_if(F.col("category") == name).alias(f"{name.lower()}_settings")
            for name in CATEGORIES
        ),
    )


def _load_views_and_index(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "view_requests"),
        History(spark, data_dir).index(),
    )


def _load_views_and_published_index(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    """Load the views and the index, round-tripping it through CSV as a dashboard would read it."""
    views, index = _load_views_and_index(spark, data_dir)
    return views, read_index(
        spark, create_empty_state(spark, data_dir).index.replace(index)
    )


def dashboard_series(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Recompute the published index with each view's weights and filter it to the date range."""
    return view_series(*_load_views_and_published_index(spark, data_dir))


def dashboard_headline(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each view's latest value, change, category, peak, coverage and staleness flag."""
    return view_headlines(*_load_views_and_index(spark, data_dir))


def dashboard_components(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the three smoothed components within each view's date range."""
    return view_components(*_load_views_and_index(spark, data_dir))


def dashboard_category_runs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Merge consecutive months of the same category into each view's shaded chart periods."""
    return view_category_runs(*_load_views_and_index(spark, data_dir))


def dashboard_detail_table(
    spark: SparkSession, data_dir: DataDir, display_path: str | None = None
) -> DataFrame:
    """Return each view's monthly detail metrics, and write a formatted copy for display."""
    details = view_details(*_load_views_and_published_index(spark, data_dir))
    display_path = (
        display_path or f"{create_job_folder(spark, data_dir, 'details')}/display"
    )
    format_for_display(details).write.parquet(display_path)
    return details


def dashboard_code_series(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each month's events by root code, with labels for the stacked chart."""
    history = History(spark, data_dir)
    return code_series(history.events(), history.monthly_volume())


def weight_grid_sensitivity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure how sensitive each month's value and category are to the weights."""
    return weight_sensitivity(History(spark, data_dir).index())

"""Date ranges and gap filling for tables with at most one row per series and day or month.

The size of such a series is bounded by its date range regardless of feed size, so windowing over
or broadcasting a single series is safe throughout the library.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import month_number


def calendar_days(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one `file_date` per day from `start` to `end` inclusive; empty if `end` < `start`."""
    offsets = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("file_date")
    )


def fill_days(daily: DataFrame, date_col: str, series: Sequence[str] = ()) -> DataFrame:
    """Add a row of nulls for each missing day within the date range of each series."""
    return _fill_gaps(daily, date_col, series, F.unix_date, F.date_add)


def fill_months(monthly: DataFrame, series: Sequence[str] = ()) -> DataFrame:
    """Add a row of nulls for each missing `month` within the date range of each series."""
    return _fill_gaps(monthly, "month", series, month_number, F.add_months)


def _fill_gaps(
    df: DataFrame,
    period_col: str,
    series: Sequence[str],
    to_ordinal: Callable[[str], Column],
    add_periods: Callable[[str, str], Column],
) -> DataFrame:
    """Explode each row over the missing periods after it, so the input is scanned only once."""
    current = to_ordinal(period_col)
    span = (
        F.lead(current).over(Window.partitionBy(*series).orderBy(period_col)) - current
    )
    exploded = (
        df.withColumn("span", span)
        .selectExpr("*", "explode(sequence(0, coalesce(span, 1) - 1)) AS step")
        .withColumn(period_col, add_periods(period_col, "step"))
    )
    value_cols = [name for name in df.columns if name not in (*series, period_col)]
    return exploded.selectExpr(
        *series,
        period_col,
        *(f"if(step = 0, {name}, NULL) AS {name}" for name in value_cols),
    )


def series_as_array(single_series: DataFrame) -> Column:
    """Return a scalar subquery with the rows of one series as an array, sorted by first column."""
    return single_series.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()


def collect_days(days: DataFrame) -> list[date]:
    """Collect the sorted dates of a table with one row per `file_date`, for scan pruning."""
    return sorted(row.file_date for row in days.select("file_date").collect())

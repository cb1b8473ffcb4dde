"""Detect keyword false positives: places that match by name but lie far from the monitored area."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History
from tidegauge.frames import with_pushdown_barrier
from tidegauge.functions.geography import great_circle_km, is_valid_coordinate
from tidegauge.functions.parsing import parse_number
from tidegauge.operators.medians import exact_medians
from tidegauge.runtime import materialise
from tidegauge.vocabulary import KEYWORDS

MAX_DISTANCE_KM = 4000.0

# Histogram bin widths in degrees (about 2 km and 3 cm). Each histogram has at most 65,536 bins.
_CELL_DEGREES = (2.0**-6, 2.0**-22)
_AXES = ("latitude", "longitude")


def _first_keyword(lowercase_text: Column, keywords: Iterable[str]) -> Column:
    sorted_keywords = sorted({keyword.lower() for keyword in keywords})
    matches = (
        F.when(F.contains(lowercase_text, F.lit(keyword)), keyword)
        for keyword in sorted_keywords
    )
    return F.coalesce(*matches, F.lit(None).cast("string"))


def _count_events_by_position(events: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Count events by place and coordinates, for places whose name contains a keyword."""
    position_counts = events.groupBy(
        "action_geo",
        parse_number(F.col("action_lat")).alias("latitude"),
        parse_number(F.col("action_long")).alias("longitude"),
    ).agg(F.count("*").alias("weight"))
    counts_with_name = with_pushdown_barrier(
        position_counts, name=F.lower("action_geo")
    )
    counts_with_keyword = counts_with_name.withColumn(
        "keyword", _first_keyword(F.col("name"), keywords)
    )
    return counts_with_keyword.filter("keyword IS NOT NULL").drop("name")


def _compute_median_centres(position_counts: DataFrame) -> DataFrame:
    """Compute median coordinates per place, plus an overall row with a null `action_geo`."""
    axis_counts = (
        position_counts.filter(is_valid_coordinate(*map(F.col, _AXES)))
        .withColumn("action_geo", F.explode(F.array("action_geo", F.lit(None))))
        .unpivot(["action_geo", "weight"], list(_AXES), "axis", "value")
        .withColumn("key", F.struct("action_geo", "axis"))
    )
    medians = exact_medians(axis_counts, _CELL_DEGREES).select("key.*", "median")
    return medians.groupBy("action_geo").agg(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
            for axis in _AXES
        )
    )


def find_ambiguous_places(
    events: DataFrame,
    keywords: Iterable[str] = KEYWORDS,
    max_distance_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Return the event count, centre and distance of each place whose name contains a keyword.

    Distance is measured to the overall centre of the events at all matching places. Centres are
    medians, so they are robust to false matches and outlier coordinates. A place without valid
    coordinates gets a null `distance_km` and `namesake` flag.
    """
    position_counts = materialise(_count_events_by_position(events, keywords), "spots")
    centres = materialise(_compute_median_centres(position_counts), "centres")
    overall_centre = (
        centres.filter("action_geo IS NULL").select(F.struct(*_AXES)).scalar()
    )
    distance = great_circle_km(
        *map(F.col, _AXES), *(F.col("waters")[axis] for axis in _AXES)
    )
    place_counts = position_counts.groupBy("action_geo", "keyword").agg(
        F.sum("weight").alias("events")
    )
    return (
        place_counts.join(
            centres.withColumn("waters", overall_centre), "action_geo", "left"
        )
        .withColumn("distance_km", distance)
        .withColumn("namesake", F.col("distance_km") > max_distance_km)
        .drop("waters")
    )


def namesake_places(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag stored places that match a keyword by name but lie far from the monitored area."""
    history = History(spark, data_dir)
    return find_ambiguous_places(history.events(), history.settings.filters.keywords)

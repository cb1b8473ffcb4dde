"""Near-duplicate detection for events of the same type that are close in time and space.

A self-join would produce a quadratic number of pairs in dense areas, so events are joined to
aggregated grid cells instead. A cell fully in range is counted from its aggregates, and one fully
out of range is pruned. Only cells on the range boundary are expanded: into finer cells while they
are dense, and then into individual events. The result is exact.

Cells are cubes in 3D Cartesian space, so the poles and the date line need no special handling.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.analysis.hotspots import with_valid_coordinates
from tidegauge.dataset import DataDir, History
from tidegauge.functions.geography import EARTH_RADIUS_KM
from tidegauge.operators.skew import with_lookup
from tidegauge.runtime import TempTables, materialise

# Events are first joined to the cells within range of their block. Side lengths are in km, and
# each divides the previous one exactly.
BLOCK_SIDE = 256.0
CELL_SIDES = (8.0, 1.0, 1 / 8, 1 / 64)

# Cells with at most this many events are expanded into individual events; larger ones are split
# into finer cells.
DIRECT_COMPARISONS = 16

_EVENT_TYPE_KEYS = ("a1_country", "a2_country", "root_code")
_AXES = ("x", "y", "z")
_PROBE_COLUMNS = ("event_id", "num_mentions", *_AXES)
_AREA_KEYS = (*_EVENT_TYPE_KEYS, "day", "area_side", "area")

# Exceeds the number of finest cells across the Earth's diameter, while its cube fits in 64 bits.
_CUBES_PER_AXIS = 2**20


def _to_cartesian_points(events: DataFrame) -> DataFrame:
    lat, long = F.radians("lat"), F.radians("long")
    return with_valid_coordinates(events.dropna(subset=list(_EVENT_TYPE_KEYS))).select(
        "event_id",
        "num_mentions",
        *_EVENT_TYPE_KEYS,
        F.unix_date("event_date").alias("day"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(long)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(long)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"),
    )


def _encode_cube_id(x: Column, y: Column, z: Column) -> Column:
    return (x * _CUBES_PER_AXIS + y) * _CUBES_PER_AXIS + z


def _cube_id(side: Column | float) -> Column:
    """Return the id of the cube with the given side length that contains the event."""
    return _encode_cube_id(*(F.floor(F.col(axis) / side) for axis in _AXES))


def _with_area(points: DataFrame, side: Column) -> DataFrame:
    return points.withColumn("area_side", side).withColumn(
        "area", _cube_id(F.col("area_side"))
    )


def _aggregate_cells(points: DataFrame, side: float, area_side: float) -> DataFrame:
    """Compute each cell's totals and bounding box, keyed by its parent cube (`area`)."""
    cell_points = _with_area(points, F.lit(area_side)).withColumn(
        "cell", _cube_id(side)
    )
    return cell_points.groupBy(*_AREA_KEYS, "cell").agg(
        F.col("day").alias("cell_day"),
        F.lit(side).alias("cell_side"),
        F.count("*").alias("members"),
        F.sum("num_mentions").alias("mentions"),
        F.min("event_id").alias("lowest_id"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _singleton_cells(points: DataFrame) -> DataFrame:
    """Represent each event as a single-member cell, keyed by its parent cell at each resolution."""
    return _with_area(points, F.explode(F.lit(list(CELL_SIDES)))).selectExpr(
        *_AREA_KEYS,
        "area AS cell",
        "day AS cell_day",
        "0D AS cell_side",
        "1 AS members",
        "num_mentions AS mentions",
        "event_id AS lowest_id",
        *(f"{axis} AS {bound}_{axis}" for bound in ("low", "high") for axis in _AXES),
    )


def _replicate_to_nearby_blocks(
    cells: DataFrame, reach: float, max_days: int
) -> DataFrame:
    """Replicate each cell to every day and block that could contain a neighbour of its events."""
    for axis in _AXES:
        first_block = F.floor((F.col(f"low_{axis}") - reach) / BLOCK_SIDE)
        last_block = F.floor((F.col(f"high_{axis}") + reach) / BLOCK_SIDE)
        cells = cells.withColumn(axis, F.explode(F.sequence(first_block, last_block)))
    days = F.sequence(F.col("day") - max_days, F.col("day") + max_days)
    replicated = cells.withColumn("area", _encode_cube_id(*map(F.col, _AXES))).drop(
        *_AXES
    )
    return replicated.withColumn("day", F.explode(days))


def _meet(probes: DataFrame, cells: DataFrame, reach: float) -> DataFrame:
    """Join each probe event to the cells in its area that are at least partly in range.

    The matched cell becomes the result's `area`, which is the join key at the next resolution.
    """

    def in_range(offset_template: str) -> Column:
        squares = (f"pow({offset_template.format(axis)}, 2)" for axis in _AXES)
        return F.expr(" + ".join(squares)) <= reach**2

    overlaps = in_range("greatest(low_{0} - {0}, {0} - high_{0}, 0D)")
    is_contained = in_range("greatest({0} - low_{0}, high_{0} - {0})")
    # If the probe itself has the cell's lowest id, the cell must be expanded to find the next one.
    is_min_id_known = F.expr("lowest_id <> event_id OR members = 1")
    probes, cells = (
        df.withColumn("key", F.struct(*_AREA_KEYS)) for df in (probes, cells)
    )
    joined = with_lookup(
        probes, cells.drop(*_AREA_KEYS), "key", spread_by="event_id"
    ).filter(overlaps)
    rekeyed = joined.withColumns(
        {
            "day": F.col("cell_day"),
            "area_side": F.col("cell_side"),
            "area": F.col("cell"),
        }
    )
    is_resolved = (is_contained & is_min_id_known).alias("settled")
    return rekeyed.select(
        *_PROBE_COLUMNS, *_AREA_KEYS, "members", "mentions", "lowest_id", is_resolved
    )


def _join_cells_in_range(
    points: DataFrame, reach: float, max_days: int, temp_tables: TempTables
) -> DataFrame:
    """Join each event to disjoint cells that together contain exactly the events in its range."""
    level_matches = []
    is_dense = F.col("members") > DIRECT_COMPARISONS
    should_split = ~F.col("settled") & is_dense & (F.col("area_side") > CELL_SIDES[-1])
    probes = _with_area(points, F.lit(BLOCK_SIDE))
    for area_side, side in pairwise((BLOCK_SIDE, *CELL_SIDES)):
        cells = _aggregate_cells(points, side, area_side)
        if area_side == BLOCK_SIDE:
            cells = _replicate_to_nearby_blocks(cells, reach, max_days)
        level_matches.append(temp_tables.write(_meet(probes, cells, reach)))
        probes = (
            level_matches[-1].filter(should_split).select(*_PROBE_COLUMNS, *_AREA_KEYS)
        )
    matches = reduce(DataFrame.union, level_matches)
    leaf_probes = matches.filter(~F.col("settled") & ~should_split).select(
        *_PROBE_COLUMNS, *_AREA_KEYS
    )
    return matches.filter("settled").union(
        _meet(leaf_probes, _singleton_cells(points), reach)
    )


def count_neighbours(
    events: DataFrame, max_km: float = 25.0, max_days: int = 1
) -> DataFrame:
    """For each event with neighbours, return their count, lowest id and total mentions."""
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(max_km / EARTH_RADIUS_KM / 2)
    with TempTables(events.sparkSession, "neighbours") as tables:
        matches = _join_cells_in_range(
            tables.write(_to_cartesian_points(events)), chord_km, max_days, tables
        )
        # Every event matches itself exactly once, so exclude the self-match from the totals.
        totals = matches.groupBy("event_id").agg(
            (F.sum("members") - 1).alias("neighbours"),
            F.min(F.nullif("lowest_id", "event_id")).alias("first_neighbour"),
            (F.sum("mentions") - F.max("num_mentions")).alias("neighbour_mentions"),
        )
        return materialise(totals.filter("neighbours > 0"), "neighbours")


def nearby_duplicate_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find possible duplicate events that exact-key deduplication does not merge."""
    return count_neighbours(History(spark, data_dir).events())

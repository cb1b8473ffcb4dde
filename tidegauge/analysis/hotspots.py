"""Spatial hotspots: yearly grid aggregates and contiguous regions of dense cells."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History
from tidegauge.frames import with_pushdown_barrier
from tidegauge.functions.geography import is_valid_coordinate
from tidegauge.functions.parsing import parse_number
from tidegauge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

CELLS_PER_DEGREE = 4
GRID_CELL_KEYS = ("event_year", "lat_cell", "long_cell")

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_valid_coordinates(events: DataFrame) -> DataFrame:
    """Filter to events with valid coordinates, adding `lat` and `long` in degrees."""
    parsed = with_pushdown_barrier(
        events,
        lat=parse_number(F.col("action_lat")),
        long=parse_number(F.col("action_long")),
    )
    return parsed.filter(is_valid_coordinate(F.col("lat"), F.col("long")))


def aggregate_by_grid_cell(events: DataFrame) -> DataFrame:
    """Aggregate by year and grid cell, adding the year's geolocated count as `year_events`."""
    by_counterpart = with_valid_coordinates(events).groupBy(
        F.year("event_date").alias("event_year"),
        F.floor(F.col("lat") * CELLS_PER_DEGREE).cast("int").alias("lat_cell"),
        F.floor(F.col("long") * CELLS_PER_DEGREE).cast("int").alias("long_cell"),
        "counterpart",
    )
    cells = (
        by_counterpart.agg(
            F.count("*").alias("events"),
            F.sum("severity").alias("severity_sum"),
            F.sum("num_mentions").alias("mentions"),
        )
        .groupBy(*GRID_CELL_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("events", "severity_sum", "mentions")
            ),
            F.expr(
                "min_by(counterpart, struct(-events, counterpart)) AS top_counterpart"
            ),
        )
    )
    # Each year's window partition is bounded by the number of grid cells.
    return cells.withColumn(
        "year_events", F.sum("events").over(Window.partitionBy("event_year"))
    )


def _connected_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node id in each node's connected component. Node ids start at 0."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        edge_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_regions(year: pd.DataFrame) -> pd.DataFrame:
    """Label each of a year's dense cells with the coordinates of its region's first cell."""
    cells = year.sort_values(["lat_cell", "long_cell"], ignore_index=True)
    lat = cells["lat_cell"].to_numpy()
    long = cells["long_cell"].to_numpy()
    grid = pd.MultiIndex.from_arrays([lat, long])
    neighbour_idx = np.concatenate(
        [
            grid.get_indexer(
                pd.MultiIndex.from_arrays([lat + lat_offset, long + long_offset])
            )
            for lat_offset, long_offset in _FORWARD_NEIGHBOUR_OFFSETS
        ]
    )
    cell_idx = np.tile(np.arange(len(cells)), len(_FORWARD_NEIGHBOUR_OFFSETS))
    has_neighbour = neighbour_idx >= 0
    roots = _connected_components(
        cell_idx[has_neighbour], neighbour_idx[has_neighbour], len(cells)
    )
    return cells.assign(lat_cell=lat[roots], long_cell=long[roots])


def cluster_dense_cells(
    grid: DataFrame, min_events: int = 2, share_divisor: int = 5000
) -> DataFrame:
    """Cluster adjacent dense cells from `aggregate_by_grid_cell` into regions.

    Each region is identified by its first cell. A dense cell holds at least `min_events` events and
    at least 1 / `share_divisor` of its year's events. A year therefore has at most `share_divisor`
    dense cells regardless of data volume, so a single task can label it.
    """
    event_count = F.col("events")
    is_dense = (event_count >= min_events) & (
        event_count * share_divisor >= F.col("year_events")
    )
    dense = grid.filter(is_dense).select(*GRID_CELL_KEYS, "events", "severity_sum")
    labelled = dense.groupBy("event_year").applyInPandas(_label_regions, dense.schema)
    return labelled.groupBy(*GRID_CELL_KEYS).agg(
        F.count("*").alias("cells"),
        F.sum(event_count).alias("events"),
        F.sum("severity_sum").alias("severity_sum"),
        F.max(event_count).alias("peak_events"),
    )


def hotspot_grid(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate each year's events on a quarter-degree grid."""
    return aggregate_by_grid_cell(History(spark, data_dir).events()).selectExpr(
        *GRID_CELL_KEYS,
        "events",
        "severity_sum",
        "mentions",
        "events / year_events AS share",
        "top_counterpart",
    )


def hotspot_regions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster each year's dense grid cells into contiguous hotspots of any shape."""
    return cluster_dense_cells(
        aggregate_by_grid_cell(History(spark, data_dir).events())
    )

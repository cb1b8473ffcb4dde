"""Confidence bands for the index, estimated with a Poisson bootstrap over the events.

Each resample gives every event a Poisson(1) weight. That needs no global count, so all resamples
are drawn in one pass and only their monthly totals are shuffled. An event's weights are seeded by
its id, which makes the bands independent of partitioning and task retries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History
from tidegauge.functions.dates import month_start
from tidegauge.operators.index import build_index_from_rates, normalise
from tidegauge.runtime import register_pickle_by_value
from tidegauge.settings import DEFAULT_INDEX, IndexSettings

register_pickle_by_value(__name__)

_EVENTS_PER_CHUNK = 256
_TOTAL_COLUMNS = ("events", "severity", "goldstein")


def _build_poisson_lookup() -> np.ndarray:
    """Build a lookup table that maps 16 random bits to a Poisson(1) sample."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.float64)


def _random_uint16(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate `count` random uint16 values per seed using SplitMix64."""
    steps = np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64)
    bits = seeds.astype(np.uint64)[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.uint16)[:, :count]


def _resample_partition(
    batches: Iterable[pd.DataFrame], resamples: int
) -> Iterator[pd.DataFrame]:
    """Yield a partition's monthly totals for each resample. Resample 0 is the original data."""
    poisson_lookup = _build_poisson_lookup()
    totals = defaultdict(lambda: np.zeros((len(_TOTAL_COLUMNS), resamples + 1)))
    for batch in batches:
        seeds = batch["seed"].to_numpy()
        metrics = batch[list(_TOTAL_COLUMNS)].to_numpy()
        for month, rows in batch.groupby("month").indices.items():
            for chunk in np.array_split(rows, math.ceil(len(rows) / _EVENTS_PER_CHUNK)):
                weights = poisson_lookup.take(
                    _random_uint16(seeds[chunk], resamples + 1)
                )
                weights[:, 0] = 1
                totals[month] += metrics[chunk].T @ weights
    for month, sums in totals.items():
        key_columns = {"month": month, "resample": np.arange(resamples + 1)}
        yield pd.DataFrame(key_columns | dict(zip(_TOTAL_COLUMNS, sums)))


def bootstrap_bands(
    events: DataFrame,
    volume: DataFrame,
    settings: IndexSettings = DEFAULT_INDEX,
    *,
    resamples: int = 600,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute each month's index value and confidence band, recomputing baselines per resample."""
    seeded = events.select(
        month_start("event_date"),
        F.xxhash64(F.lit(seed), "event_id").alias("seed"),
        F.lit(1.0).alias("events"),
        "severity",
        "goldstein",
    )
    partial_sums = seeded.mapInPandas(
        partial(_resample_partition, resamples=resamples),
        "month DATE, resample BIGINT, events DOUBLE, severity DOUBLE, goldstein DOUBLE",
    )
    series_keys = ["resample"]
    monthly = partial_sums.groupBy(*series_keys, "month").agg(
        F.sum("events").alias("conflict_events"),
        F.sum("severity").alias("weighted_events"),
        F.try_divide(F.sum("goldstein"), F.sum("events")).alias("avg_goldstein"),
    )
    indices = build_index_from_rates(
        normalise(monthly, volume, series_keys), settings, series_keys
    )

    value = F.col("index_value")
    is_original = F.col("resample") == 0
    tail = (1 - confidence) / 2
    band = F.percentile(F.when(~is_original, value), [tail, 1 - tail])
    # Round off floating-point noise, which depends on the order in which partial sums are merged.
    bands = indices.groupBy("month").agg(
        F.max(F.when(is_original, value)).alias("index_value"),
        F.round(band[0], 6).alias("band_low"),
        F.round(band[1], 6).alias("band_high"),
    )
    return bands.filter("index_value IS NOT NULL")


def index_confidence_bands(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute a 95% bootstrap confidence band per month, to separate index changes from noise."""
    history = History(spark, data_dir)
    return bootstrap_bands(history.events(), history.monthly_volume())

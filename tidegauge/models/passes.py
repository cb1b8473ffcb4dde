"""Aggregate fixed-size statistics over all rows, as one pass of an iterative fit."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def sum_batch_statistics(
    df: DataFrame,
    compute_stats: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the integer arrays that `compute_stats` returns for each record batch of `df`.

    Integer sums are order-independent, so a fit that keeps its statistics in fixed point produces
    the same model under any partitioning.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(compute_stats, batches), np.zeros(shape, np.int64)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell BIGINT, value BIGINT")
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape, np.int64)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total

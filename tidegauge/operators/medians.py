"""Exact medians for groups of any size.

Spark's built-in `median` holds all distinct values of a group in one task. This module uses
successively finer histograms instead, so a task sees only the sub-bins of the median's bin.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(counts: DataFrame, bin_widths: Sequence[float]) -> DataFrame:
    """Compute the `median` per `key` from rows giving a finite `value` and its count (`weight`).

    For an even number of values, the median is the mean of the middle two. `bin_widths` are
    descending powers of two, which bound the work per task and don't affect the result. `counts` is
    scanned once per histogram, so it should be materialised.
    """
    value = F.col("value")
    total_weight = F.sum("weight")
    bin_levels = [F.lit(True), *(F.floor(value / width) for width in bin_widths), value]
    sizes = counts.groupBy("key").agg(total_weight.alias("size"))
    target_ranks = sizes.selectExpr(
        "key",
        "true AS cell",
        "posexplode(array((size - 1) DIV 2, size DIV 2)) AS (side, rank)",
    )
    cumulative_window = Window.partitionBy("key", "cell", "side").orderBy("part")
    for coarse, fine in pairwise(bin_levels):
        by_bin = counts.groupBy("key", coarse.alias("cell"), fine.alias("part"))
        target_ranks = (
            by_bin.agg(total_weight.alias("weight"))
            .join(target_ranks, ["key", "cell"])
            .withColumn(
                "rank",
                F.col("rank") - total_weight.over(cumulative_window) + F.col("weight"),
            )
            .filter("rank >= 0 AND rank < weight")
            .selectExpr("key", "part AS cell", "side", "rank")
        )
    return target_ranks.groupBy("key").agg(F.avg("cell").alias("median"))

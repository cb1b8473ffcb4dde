"""Consecutive row numbers in a global sort order, without shuffling to a single partition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.arrays import lengths_to_bounds
from tidegauge.runtime import materialise

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_row_numbers(df: DataFrame, *order: Column | str, **options: str) -> DataFrame:
    """Add a zero-based `row_no`. The sort order should not leave large groups of tied rows.

    Rows are range-partitioned, sorted and written with the given Parquet options. Only the row
    count of each partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = sorted_df.withColumn("row_no", F.monotonically_increasing_id())
    numbered_df = materialise(sorted_df, "numbered", **options)
    numbered_df = numbered_df.withColumn("range_no", F.shiftright("row_no", _ROW_BITS))
    partition_sizes = sorted(numbered_df.groupBy("range_no").count().collect())
    partition_ids, counts = np.array(partition_sizes, np.int64).reshape(-1, 2).T
    offsets = pa.table(
        {
            "range_no": partition_ids,
            "by": lengths_to_bounds(counts)[:-1] - (partition_ids << _ROW_BITS),
        }
    )
    joined_df = numbered_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "range_no"
    )
    return joined_df.select(
        *df.columns, (F.col("row_no") + F.col("by")).alias("row_no")
    )

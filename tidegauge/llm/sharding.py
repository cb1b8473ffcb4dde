"""Sharding by longest processing time (Graham, 1969).

Groups that must stay together are assigned, largest first, to the least loaded shard. Groups of
equal size are interchangeable, so the heap only needs the group count per size. For `n` total
bytes there are fewer than `sqrt(2n)` distinct sizes, and in practice far fewer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.arrays import lengths_to_bounds
from tidegauge.llm.documents import (
    nest_input_columns,
    read_corpus_table,
    text_bytes,
    unnest_input_columns,
)
from tidegauge.llm.numbering import with_row_numbers
from tidegauge.operators.skew import with_lookup
from tidegauge.runtime import TempTables

NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8


def _compute_target_load(loads: Iterable[int], added_load: int) -> int:
    """Return the load the least loaded shards reach when `added_load` is spread by water-filling."""
    total_load, num_filled = added_load, 0
    for load in sorted(loads):
        if load * num_filled > total_load:
            break
        total_load = total_load + load
        num_filled = num_filled + 1
    return total_load // num_filled


def allocate_groups(
    size_counts: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[dict[int, int]]:
    """Yield the number of groups per shard for each (size, group count), given largest size first.

    Equivalent to popping the least loaded shard off the heap once per group, with ties going to the
    lowest shard number. Assignments that are certain to happen are made in bulk.
    """
    heap = [(0, shard) for shard in range(num_shards)]
    for size, num_groups in size_counts:
        allocation = {}
        if num_groups > num_shards:
            target = _compute_target_load((load for load, _ in heap), size * num_groups)
            allocation = {
                shard: (target - load) // size
                for load, shard in heap
                if target - load >= size
            }
            heap = sorted(
                (load + size * allocation.get(shard, 0), shard) for load, shard in heap
            )
        for _ in range(num_groups - sum(allocation.values())):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            allocation[shard] = allocation.get(shard, 0) + 1
        yield allocation


def _build_allocation_plan(groups: DataFrame, num_shards: int) -> DataFrame:
    """Return, per `size`, the target shards (`takers`) and their exclusive end row numbers (`ends`)."""
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    shard_ids = []
    group_counts = []
    shards_per_size = []
    for allocation in allocate_groups(
        zip(*size_counts.to_pydict().values()), num_shards
    ):
        shard_ids.extend(allocation)
        group_counts.extend(allocation.values())
        shards_per_size.append(len(allocation))
    offsets = lengths_to_bounds(shards_per_size).astype(np.int32)
    plan = {
        "size": size_counts["size"],
        "takers": pa.ListArray.from_arrays(offsets, pa.array(shard_ids, pa.int32())),
        "ends": pa.ListArray.from_arrays(offsets, lengths_to_bounds(group_counts)[1:]),
    }
    return groups.sparkSession.createDataFrame(pa.table(plan))


def assign_shards(
    df: DataFrame, group_key: Column, size: Column, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both zero-based and contiguous.

    Rows with the same `group_key` share a shard and get consecutive slots; nulls form one group,
    and duplicate rows each get a slot. A size that is null or below 1 counts as 1. Groups of equal
    size are ordered by a digest of their key, so the result doesn't depend on the partitioning.
    Existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    digest = F.coalesce(F.unhex(F.md5(group_key.cast("string"))), F.lit(b""))
    weight = F.greatest(size.cast("long"), F.lit(1))
    with TempTables(df.sparkSession, "shards") as temp_tables:
        keyed = nest_input_columns(
            df, digest=digest, size=weight, serial=F.monotonically_increasing_id()
        )
        keyed = temp_tables.write(keyed)
        groups = temp_tables.write(
            keyed.groupBy("digest").agg(F.sum("size").alias("size"))
        )
        ranked = with_row_numbers(groups, F.desc("size"), "digest")
        planned = with_lookup(
            ranked,
            _build_allocation_plan(groups, num_shards),
            "size",
            spread_by="row_no",
        )
        range_index = F.size(F.filter("ends", lambda end: end <= F.col("row_no")))
        group_shards = planned.select(
            "digest", F.get("takers", range_index).alias("shard")
        )
        assigned = with_lookup(keyed, group_shards, "digest", spread_by="serial")
        assigned = temp_tables.write(
            assigned.withColumn("draw", F.xxhash64(F.col("row").cast("string")))
        )
        numbered = with_row_numbers(assigned, "shard", "digest", "draw", "serial")
    shard_offsets = numbered.groupBy("shard").agg(F.min("row_no").alias("first_row"))
    joined = numbered.join(F.broadcast(shard_offsets), "shard")
    return unnest_input_columns(
        joined.withColumn("slot", F.expr("row_no - first_row")), "shard", "slot"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard` and sorted by `slot`."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, keeping identical texts together."""
    documents = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.md5(text_bytes()).alias("text_md5"),
    )
    assigned = assign_shards(documents, F.col("text_md5"), F.col("size")).drop(
        "text_md5"
    )
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.brute_force import shard_loads
from tests.llm.corpora import (
    make_documents_df,
    read_input_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from tidegauge.llm import sharding


def assert_contiguous_slots(assigned_rows):
    slots_by_shard = defaultdict(list)
    for row in assigned_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(
    st.dictionaries(st.integers(1, 200), st.integers(1, 60), max_size=8),
    st.integers(1, 7),
)
def test_bulk_allocation_matches_sequential_allocation(counts, num_shards):
    allocations = sharding.allocate_groups(
        sorted(counts.items(), reverse=True), num_shards
    )
    assert list(allocations) == shard_loads(Counter(counts).elements(), num_shards)[1]


def test_balanced_shards_matches_reference_loads(spark, data_dir):
    texts = {doc_id: text.encode() for doc_id, text in read_input_rows(data_dir)}
    assigned_rows = sharding.balanced_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows((row[:4] for row in assigned_rows), expected)
    assert_contiguous_slots(assigned_rows)
    group_sizes, loads = Counter(), Counter()
    for row in assigned_rows:
        group_sizes[texts[row.doc_id], row.shard] += row.size
        loads[row.shard] += row.size
    assert len(group_sizes) == len(set(texts.values()))
    assert [loads[shard] for shard in range(24)] == shard_loads(
        group_sizes.values(), 24
    )[0]


def test_skewed_and_edge_case_groups_are_colocated_regardless_of_partitioning(
    spark, tmp_path
):
    rows = edge_case_rows() + [(doc_id, "copy" * 500) for doc_id in range(200, 500)]

    def assign(num_partitions):
        docs_df = with_conflicting_columns(
            make_documents_df(spark, rows, num_partitions), "shard", "slot"
        )
        return sharding.assign_shards(docs_df, F.col("text"), F.length("text"), 4)

    assigned_df = assign(1)
    assigned_rows = assigned_df.collect()
    assert_same_rows(assigned_rows, assign(5).collect())
    assert_same_rows(((row.doc_id, row.text) for row in assigned_rows), rows)
    assert_contiguous_slots(assigned_rows)
    assert len({(row.text, row.shard) for row in assigned_rows}) == len(
        {text for _, text in rows}
    )
    assert {row.text for row in assigned_rows if row.shard == 0} == {"copy" * 500}
    assert {row.size for row in assigned_rows} == {"mine"}

    sharding.write_shards(
        assigned_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards")
    )
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=0")).count() == 300


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert sharding.assign_shards(
        make_documents_df(spark, []), F.col("text"), F.lit(1)
    ).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        sharding.assign_shards(make_documents_df(spark, []), F.col("text"), F.lit(1), 0)

"""Force the skew-handling code paths on small inputs and check them against brute force."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import events, make_df, stored
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tidegauge.analysis import neighbours
from tidegauge.analysis.neighbours import count_neighbours
from tidegauge.analysis.networks import group_into_stories
from tidegauge.dataset import History
from tidegauge.definitions import load_sql_definition
from tidegauge.operators import skew
from tidegauge.operators.graph import connected_components
from tidegauge.operators.skew import top_n_per_group, with_group_totals, with_lookup

SKEWED_KEYS = (
    ["hot"] * 3000
    + ["warm"] * 200
    + ["mild"] * 150
    + [f"cold {n % 90}" for n in range(200)]
)


@pytest.fixture
def skewed(spark, monkeypatch):
    """Yield a DataFrame with three hot keys, with skew handling capped at two of them."""
    monkeypatch.setattr(skew, "LARGE_GROUP_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_LARGE_GROUPS", 2)
    overrides = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in overrides.items():
        spark.conf.set(f"spark.sql.{name}", value)
    yield make_df(spark, "id BIGINT, key STRING", enumerate(SKEWED_KEYS))
    for name in overrides:
        spark.conf.unset(f"spark.sql.{name}")


def ids_by_key():
    ids = defaultdict(list)
    for row_id, key in enumerate(SKEWED_KEYS):
        ids[key].append(row_id)
    return ids


def largest_task_share(df):
    return max(df.rdd.glom().map(len).collect()) / len(SKEWED_KEYS)


def test_group_totals_are_exact_and_evenly_partitioned(skewed):
    aggregations = {"size": F.count("*"), "lowest": F.min("id")}
    result_df = with_group_totals(skewed, "key", aggregations, spread_by="id")
    ids = ids_by_key()
    expected = [
        (key, row_id, len(ids[key]), ids[key][0])
        for row_id, key in enumerate(SKEWED_KEYS)
    ]
    assert_same_rows(result_df.collect(), expected)
    assert largest_task_share(result_df) < 0.25


def test_lookup_join_is_exact_and_evenly_partitioned(spark, skewed):
    values = {"hot": 1, "mild": 2, "cold 3": 3, "unused": 4}
    lookup_df = make_df(spark, "key STRING, value INT", values.items())
    result_df = with_lookup(skewed, lookup_df, "key", spread_by="id")
    assert_same_rows(
        result_df.collect(),
        [(key, i, values.get(key)) for i, key in enumerate(SKEWED_KEYS)],
    )
    assert largest_task_share(result_df) < 0.25


def test_top_n_per_group_includes_full_group_total(skewed):
    result_df = top_n_per_group(
        skewed, ["key"], [F.desc("id")], 2, amount=F.col("id"), spread_by="id"
    )
    expected = [
        (ids[-row_no], key, row_no, sum(ids))
        for key, ids in ids_by_key().items()
        for row_no in (1, 2)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_handles_chains_stars_and_cycles(spark, monkeypatch):
    monkeypatch.setattr(skew, "LARGE_GROUP_ROWS", 100)
    chain_nodes = random.Random(0).sample(range(-(2**62), 2**62 - 1), 400)
    star_edges = [(0, leaf) for leaf in range(1, 300)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        (1000, 1001),
        (1001, 1000),
        (2000, 2000),
    ]
    labels_df = connected_components(make_df(spark, "a BIGINT, b BIGINT", edges))
    members = defaultdict(list)
    for node, component in sorted(labels_df.collect()):
        members[component].append(node)
    assert sorted(members.values(), key=len) == [
        [1000, 1001],
        list(range(300)),
        sorted(chain_nodes),
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_story_clusters_match_sql_with_salted_groups(spark, data_dir, monkeypatch):
    monkeypatch.setattr(skew, "LARGE_GROUP_ROWS", 3)
    stories_df = group_into_stories(History(spark, data_dir).reports())
    assert_matches_sql(
        stories_df, connect(data_dir), load_sql_definition("story_clusters")
    )


def haversine_km(point_a, point_b):
    lat_a, lat_b, delta_long = map(
        math.radians, (point_a[0], point_b[0], point_a[1] - point_b[1])
    )
    long_term = math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_long / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_a - lat_b) / 2) ** 2 + long_term)))
    )


@pytest.mark.parametrize("direct_comparisons", [0, 16])
def test_count_neighbours_handles_dense_clusters_pole_and_antimeridian(
    spark, monkeypatch, direct_comparisons
):
    monkeypatch.setattr(neighbours, "DIRECT_COMPARISONS", direct_comparisons)
    rng = random.Random(0)
    positions = [(10.0, 114.0)] * 100
    for _ in range(200):
        positions.append((rng.gauss(10, 0.1), rng.gauss(114.2, 0.1)))
        positions.append((rng.uniform(89.6, 90), rng.uniform(-180, 180)))
        positions.append(
            (rng.gauss(0, 0.1), rng.choice([-1, 1]) * rng.uniform(179.7, 180))
        )
    points = {
        event_id: (position, rng.randint(1, 4))
        for event_id, position in enumerate(positions, 1)
    }
    rows = [
        stored(f"2019-03-0{event_day}", action_geo=str(event_id), num_mentions=event_id)
        | {"action_lat": repr(lat), "action_long": repr(long)}
        for event_id, ((lat, long), event_day) in points.items()
    ]
    neighbour_ids = {
        event_id: [
            other_id
            for other_id, (other_pos, other_day) in points.items()
            if other_id != event_id
            and abs(event_day - other_day) <= 1
            and haversine_km(pos, other_pos) <= 25
        ]
        for event_id, (pos, event_day) in points.items()
    }
    expected = [
        (event_id, len(ids), min(ids), sum(ids))
        for event_id, ids in neighbour_ids.items()
        if ids
    ]
    assert_same_rows(count_neighbours(events(spark, rows)).collect(), expected)


def test_hotspot_in_sparse_data_is_subdivided_and_evenly_partitioned(
    spark, skewed, monkeypatch
):
    rng = random.Random(0)
    partition_sizes = []
    original_join = neighbours._meet

    def spy_join(*args):
        joined_df = original_join(*args)
        partition_sizes.append(
            [
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )
        return joined_df

    monkeypatch.setattr(neighbours, "_meet", spy_join)
    monkeypatch.setattr(skew, "MAX_LARGE_GROUPS", 100)
    dense_points = [(rng.gauss(10, 1e-4), rng.gauss(114, 1e-4)) for _ in range(1000)]
    sparse_points = [(lat, long) for lat in range(-60, 0) for long in range(50)]
    rows = [
        stored(
            action_geo=str(i),
            num_mentions=1,
            action_lat=repr(lat),
            action_long=repr(long),
        )
        for i, (lat, long) in enumerate(dense_points + sparse_points)
    ]
    expected = [
        (event_id, 999, 2 if event_id == 1 else 1, 999) for event_id in range(1, 1001)
    ]
    assert_same_rows(count_neighbours(events(spark, rows)).collect(), expected)
    assert (
        sum(map(sum, partition_sizes)) < 5 * len(rows)
        and max(partition_sizes[0]) < sum(partition_sizes[0]) / 5
    )

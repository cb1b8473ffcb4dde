"""Validate iterative, sampling-based and sketch-based results against exact computations."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.builders import make_df, make_report
from tests.compare import assert_same_rows, connect
from tidegauge.analysis.networks import hostility_rank
from tidegauge.analysis.timeseries import find_optimal_segments, index_changepoints
from tidegauge.analysis.uncertainty import bootstrap_bands, index_confidence_bands
from tidegauge.dataset import History
from tidegauge.definitions import load_sql_definition
from tidegauge.quality import syndication
from tidegauge.quality.coverage import (
    approx_distinct_coverage,
    estimate_distinct_coverage,
)
from tidegauge.quality.feed import approx_mention_quantiles
from tidegauge.quality.syndication import (
    find_candidate_pairs,
    extract_outlet_items,
    find_similar_outlets,
    syndicated_outlets,
)


def test_hostility_rank_matches_exact_pagerank(spark, any_data_dir):
    monthly_edges = connect(any_data_dir).sql(f"""
        SELECT date_trunc('month', event_date)::DATE, list((a1_country, a2_country, severity))
        FROM ({load_sql_definition("pair_events")}) GROUP BY ALL
    """)
    expected = []
    for month, edges in monthly_edges.fetchall():
        countries = sorted({country for edge in edges for country in edge[:2]})
        count = len(countries)
        adjacency = np.zeros((count, count))
        for actor, target, severity in edges:
            adjacency[countries.index(actor), countries.index(target)] += severity
        transition = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1.0)
        transition /= transition.sum(axis=1, keepdims=True)
        scores = np.linalg.solve(
            np.eye(count) - 0.85 * transition.T, np.full(count, 0.15 / count)
        )
        expected += zip(
            [month] * count,
            countries,
            adjacency.sum(axis=1),
            adjacency.sum(axis=0),
            scores,
        )
    assert_same_rows(hostility_rank(spark, any_data_dir).collect(), expected)


def segmentation_cost(values, changepoints):
    penalty = values.var() * math.log(len(values))
    return sum(
        segment.var() * len(segment) + penalty
        for segment in np.split(values, changepoints)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=8))
def test_optimal_segments_minimise_cost(counts):
    values = np.array(counts) / 10
    candidates = range(1, len(values))
    splits = (
        list(cuts)
        for n in range(len(values))
        for cuts in itertools.combinations(candidates, n)
    )
    changepoints = np.unique(find_optimal_segments(values))[1:]
    assert segmentation_cost(values, changepoints) == approx(
        min(segmentation_cost(values, s) for s in splits)
    )
    assert len(set(counts)) > 1 or not changepoints.size


def test_segments_cover_each_series_without_overlap(spark, any_data_dir):
    series = connect(any_data_dir).sql(f"""
        SELECT counterpart, list(month ORDER BY month), list(weighted_per_100k ORDER BY month)
        FROM ({load_sql_definition("counterpart_index")}) GROUP BY ALL
    """)
    expected = []
    for counterpart, months, rates in series.fetchall():
        boundaries = [
            *np.unique(find_optimal_segments(np.array(rates))).tolist(),
            len(rates),
        ]
        expected += [
            (
                counterpart,
                months[start],
                months[end - 1],
                end - start,
                np.mean(rates[start:end]),
            )
            for start, end in itertools.pairwise(boundaries)
        ]
    assert_same_rows(index_changepoints(spark, any_data_dir).collect(), expected)


def test_confidence_bands_match_larger_reference_bootstrap(spark, data_dir):
    connection = connect(data_dir)
    index_pdf = connection.sql(load_sql_definition("rebuild_index")).order("month").df()
    events_pdf = (
        connection.sql(load_sql_definition("scored_events")).order("event_id").df()
    )
    rng, totals = np.random.default_rng(0), []
    for month in index_pdf.month.dt.to_period("M"):
        month_pdf = events_pdf[events_pdf.event_date.dt.to_period("M") == month].assign(
            one=1
        )
        totals.append(
            rng.poisson(1, (5000, len(month_pdf)))
            @ month_pdf[["severity", "one", "goldstein"]]
        )
    severity, count, score = np.stack(totals).transpose(2, 1, 0)
    volume = index_pdf.feed_total.to_numpy()
    is_base_year = index_pdf.month.dt.year == 2019
    components = (
        severity / volume,
        count / volume,
        -score / np.where(count > 0, count, np.nan),
    )
    rebased = [
        100 * comp / np.nanmean(comp[:, is_base_year], axis=1, keepdims=True)
        for comp in components
    ]
    replicates = np.average(rebased, axis=0, weights=[0.5, 0.3, 0.2])[
        :, index_pdf.index_value.notna()
    ]

    bands_pdf = index_confidence_bands(spark, data_dir).orderBy("month").toPandas()
    assert list(bands_pdf.index_value) == approx(list(index_pdf.index_value.dropna()))
    bounds = np.nanquantile(replicates, [0.005, 0.06, 0.94, 0.995], axis=0)
    within_bounds = bands_pdf.band_low.between(
        *bounds[:2]
    ) & bands_pdf.band_high.between(*bounds[2:])
    assert within_bounds.mean() >= 0.95


def test_bootstrap_bands_do_not_depend_on_partitioning(spark, any_data_dir):
    history = History(spark, any_data_dir)
    single_partition_rows, multi_partition_rows = (
        bootstrap_bands(
            history.events().repartition(num_partitions), history.monthly_volume()
        ).collect()
        for num_partitions in (1, 7)
    )
    assert_same_rows(single_partition_rows, multi_partition_rows)


def test_approx_distinct_counts_are_within_tolerance(spark, any_data_dir):
    exact = sorted(
        connect(any_data_dir)
        .sql(load_sql_definition("exact_distinct_coverage"))
        .fetchall()
    )
    estimated = sorted(approx_distinct_coverage(spark, any_data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == approx(exact_row[3:], rel=0.05)


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    feed_df = spark.range(200_000).selectExpr(
        "'CHN' AS a1_country",
        "add_months(DATE '2024-01-01', int(id / 100000)) AS file_date",
        "concat('https://', id % 150000, '.example/', id) AS source_url",
        "string(NULL) AS action_geo",
    )
    february = estimate_distinct_coverage(feed_df).orderBy("month").collect()[1]
    assert february[3:] == approx((100_000, 100_000, 0, 150_000), rel=0.05)


def test_approx_mention_quantiles_have_bounded_rank_error(spark, any_data_dir):
    groups = connect(any_data_dir).sql(f"""
        SELECT date_trunc('month', file_date)::DATE, root_code, list_sort(list(num_mentions))
        FROM ({load_sql_definition("typed_reports", text_reports="feed_reports")})
        WHERE root_code SIMILAR TO '0[1-9]|1[0-9]|20' GROUP BY ALL ORDER BY ALL
    """)
    estimated = sorted(approx_mention_quantiles(spark, any_data_dir).collect())
    for row, (month, root_code, mentions) in zip(
        estimated, groups.fetchall(), strict=True
    ):
        count = len(mentions)
        assert row[:4] == (month, root_code, count, mentions[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = [
                rank for rank, value in enumerate(mentions, 1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_syndicated_pairs_are_exact_and_complete(spark, any_data_dir):
    expected = set(
        connect(any_data_dir)
        .sql(load_sql_definition("exact_syndicated_outlets"))
        .fetchall()
    )
    actual = [tuple(row) for row in syndicated_outlets(spark, any_data_dir).collect()]
    assert sorted(actual) == sorted(expected)


def make_outlet_feed(spark, places_by_outlet):
    rows = [
        make_report(source_url=f"https://{outlet}.example/", action_geo=str(place))
        for outlet, places in places_by_outlet.items()
        for place in places
    ]
    return make_df(spark, "feed_reports", rows)


@pytest.mark.parametrize("shared", [4, 40])
def test_similarity_threshold_is_inclusive(spark, shared):
    outlets = defaultdict(list)
    for pair, item in itertools.product(range(200), range(2 * shared)):
        for side in "ab" if item < shared else "ab"[item % 2]:
            outlets[f"{side}{pair}"].append((pair, item))
    similar_pairs = find_similar_outlets(make_outlet_feed(spark, outlets)).collect()
    assert len(similar_pairs) == 200
    assert {(row.shared_items, row.similarity) for row in similar_pairs} == {
        (shared, 0.5)
    }


def test_single_item_shared_by_all_outlets_yields_no_candidate_pairs(spark):
    outlets = {
        name: ["big story", *((name, i) for i in range(4))] for name in range(2000)
    }
    items_df = extract_outlet_items(make_outlet_feed(spark, outlets))
    assert find_candidate_pairs(items_df, threshold=0.5, min_items=5).isEmpty()


def test_shared_wire_stories_do_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = []
    original_with_lookup = syndication.with_lookup

    def spy_with_lookup(rows, table, key, **kwargs):
        joined_df = original_with_lookup(rows, table, key, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(syndication, "with_lookup", spy_with_lookup)
    item_expr = "if(id % 30 < 10, id % 30, id + 100) AS item"
    items_df = spark.range(60_000).selectExpr("string(id div 30) AS outlet", item_expr)
    assert find_candidate_pairs(items_df, threshold=0.5, min_items=5).isEmpty()
    assert sum(join_row_counts) <= 60_000


def test_similar_outlets_match_brute_force_with_high_overlap(spark):
    rng = random.Random(0)
    outlets = {
        f"o{n:03d}": set(rng.sample(range(24), rng.randint(3, 16))) for n in range(120)
    }
    expected = [
        (
            f"{a}.example",
            f"{b}.example",
            len(items_a & items_b),
            len(items_a & items_b) / len(items_a | items_b),
        )
        for (a, items_a), (b, items_b) in itertools.combinations(outlets.items(), 2)
        if min(len(items_a), len(items_b)) >= 5
        and 2 * len(items_a & items_b) >= len(items_a | items_b)
    ]
    assert_same_rows(
        find_similar_outlets(make_outlet_feed(spark, outlets)).collect(), expected
    )

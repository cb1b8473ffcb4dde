"""Model tests: accuracy on held-out data, absence of data leakage, and reproducibility."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.builders import (
    collect_column,
    day,
    make_df,
    make_report,
    stored,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tidegauge.dataset import read_table
from tidegauge.definitions import load_sql_definition
from tidegauge.models.outlook import (
    escalation_risk,
    forecast_counterpart_rates,
    predict_violence,
    compute_smoothed_forecasts,
)
from tidegauge.models.places import (
    place_alias_effect,
    build_place_aliases,
    resolve_place_aliases,
    with_normalised_names,
)
from tidegauge.models.relations import (
    cluster_code_distributions,
    learned_component_weights,
    compute_code_distributions,
)
from tidegauge.models.relevance import (
    classify_relevance,
    draw_stratified_sample,
    relevance_classifier,
)
from tidegauge.models.topics import monthly_topics, story_topics
from tidegauge.plans.ingest import filter_reports
from tidegauge.runtime import default_setting


def area_under_curve(predictions_df, label_col, score_col):
    labelled_pdf = predictions_df.dropna(subset=[label_col]).toPandas()
    num_positive = labelled_pdf[label_col].sum()
    num_negative = (~labelled_pdf[label_col]).sum()
    rank_sum = labelled_pdf[score_col].rank()[labelled_pdf[label_col]].sum()
    return (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def test_sample_is_stratified_uniform_and_deterministic(spark, data_dir):
    filtered_df = filter_reports(spark, data_dir)
    sample = draw_stratified_sample(filtered_df).collect()
    assert_same_rows(
        draw_stratified_sample(filtered_df.repartition(5)).collect(), sample
    )
    strata_df = filtered_df.groupBy(F.trunc("file_date", "month"), "root_code").agg(
        F.collect_list("row_seq")
    )
    ids_by_stratum = {
        (month, code): sorted(ids) for month, code, ids in strata_df.collect()
    }
    sample_counts = Counter((row.month, row.root_code) for row in sample)
    assert sample_counts == {
        stratum: min(5, len(ids)) for stratum, ids in ids_by_stratum.items()
    }
    assert sum(row.weight for row in sample) == approx(filtered_df.count())
    ranks = [
        ids_by_stratum[row.month, row.root_code].index(row.row_seq) + 0.5
        for row in sample
    ]
    assert np.mean(np.divide(ranks, [row.stratum_rows for row in sample])) == approx(
        0.5, abs=0.04
    )


def test_every_holdout_report_gets_a_label_and_probability(spark, any_data_dir):
    scored_df = relevance_classifier(spark, any_data_dir)
    expected_sql = f"""
        SELECT row_seq, label, true AS sound
        FROM feed_reports LEFT JOIN ({load_sql_definition("majority_labels")}) USING (row_seq)
        WHERE file_date >= '2025-07-01'
    """
    validity_expr = (
        "probability BETWEEN 0 AND 1 AND predicted = (probability >= 0.5) AS sound"
    )
    actual_df = scored_df.selectExpr("row_seq", "label", validity_expr)
    assert_matches_sql(actual_df, connect(any_data_dir), expected_sql)


def test_relevance_classifier_trains_only_on_labels_before_cutoff(spark, data_dir):
    reports_df = read_table(spark, data_dir, "feed_reports")
    labels_df = read_table(spark, data_dir, "relevance_labels")
    scored_df = classify_relevance(reports_df, labels_df)
    assert area_under_curve(scored_df, "label", "probability") >= 0.93
    train_labels_df = labels_df.join(
        reports_df.filter("file_date < '2025-07-01'"), "row_seq", "left_semi"
    )
    rescored_df = classify_relevance(reports_df, train_labels_df)
    assert collect_column(rescored_df, "probability") == approx(
        collect_column(scored_df, "probability"), abs=1e-9
    )


def test_single_class_training_data_falls_back_to_base_rate(spark):
    reports_df = make_df(
        spark,
        "feed_reports",
        [make_report(), make_report(), {"file_date": day("2025-07-01")}],
    )
    labels_df = make_df(
        spark, "relevance_labels", [(1, "a", True), (2, "a", True), (3, "a", False)]
    )
    assert classify_relevance(reports_df, labels_df).collect() == [
        (3, False, 0.75, True)
    ]


def test_forecasts_cover_expected_months(spark, any_data_dir):
    expected_sql = f"""
        WITH series AS (
            SELECT counterpart, month, weighted_per_100k AS actual, lag(actual) OVER own AS naive,
                   row_number() OVER own AS nth, lead(month) OVER own IS NULL AS is_last
            FROM ({load_sql_definition("counterpart_index")})
            WINDOW own AS (PARTITION BY counterpart ORDER BY month))
        SELECT counterpart, month, actual, naive, true AS sound FROM series WHERE nth > 24
        UNION ALL
        SELECT counterpart, (month + INTERVAL 1 MONTH)::DATE, NULL, actual, true
        FROM series WHERE is_last AND nth >= 24
    """
    forecasts_df = forecast_counterpart_rates(spark, any_data_dir)
    actual_df = forecasts_df.withColumn(
        "sound", F.expr("forecast BETWEEN 0 AND 1e9")
    ).drop("forecast")
    assert_matches_sql(actual_df, connect(any_data_dir), expected_sql)


def test_forecasts_beat_naive_baseline(spark, data_dir):
    forecasts_df = forecast_counterpart_rates(spark, data_dir)
    relative_mae_expr = "avg(abs(forecast - actual)) / avg(abs(naive - actual))"
    assert forecasts_df.selectExpr(relative_mae_expr).first()[0] < 1


def test_forecast_ignores_future_months():
    rates = np.random.default_rng(0).gamma(2, size=40)
    for cutoff in (1, 2, 25):
        assert list(compute_smoothed_forecasts(rates[:cutoff])) == list(
            compute_smoothed_forecasts(rates)[:cutoff]
        )


def test_escalation_risk_weekly_rows_and_labels_match_sql(spark, any_data_dir):
    expected_sql = f"""
        WITH weeks AS (
            SELECT country_a, country_b, date_trunc('week', file_date)::DATE AS week_start,
                   count(*) AS events, bool_or(root_code IN ('18', '19')) AS violent
            FROM ({load_sql_definition("pair_events")}) GROUP BY ALL)
        SELECT country_a, country_b, week_start, w.events,
               CASE WHEN week_start + 13 <= (SELECT max(file_date) FROM feed_reports)
                    THEN n.violent IS TRUE END AS violent_next,
               true AS sound
        FROM weeks w
        LEFT JOIN (SELECT * REPLACE (week_start - 7 AS week_start) FROM weeks) n
            USING (country_a, country_b, week_start)
        WHERE week_start >= '2025-06-30'
    """
    risk_df = escalation_risk(spark, any_data_dir)
    actual_df = risk_df.withColumn("sound", F.expr("risk BETWEEN 0 AND 1")).drop("risk")
    assert_matches_sql(actual_df, connect(any_data_dir), expected_sql)


def test_escalation_risk_meets_auc_threshold(spark, data_dir):
    assert (
        area_under_curve(escalation_risk(spark, data_dir), "violent_next", "risk")
        >= 0.75
    )


def test_escalation_risk_ignores_late_arriving_scores(spark, data_dir):
    unscored_rows = [
        make_report(file_date, goldstein=None)
        for file_date in ("2025-06-25", "2025-07-02")
    ]
    late_rows = [
        row | {"file_date": day("2025-07-20"), "goldstein": "-9"}
        for row in unscored_rows
    ]
    extra_df = make_df(spark, "feed_reports", unscored_rows + late_rows).withColumn(
        "row_seq", -F.col("row_seq")
    )
    reports_df = read_table(spark, data_dir, "feed_reports").union(extra_df)
    point_in_time_df, full_history_df = (
        predict_violence(df)
        .filter("week_start = '2025-06-30'")
        .drop("events", "violent_next")
        for df in (reports_df.filter("file_date <= '2025-07-06'"), reports_df)
    )
    assert_same_rows(full_history_df.collect(), point_in_time_df.collect())


def test_learned_weights_match_first_principal_component(spark, any_data_dir):
    index_pdf = connect(any_data_dir).sql(load_sql_definition("all_pairs_index")).df()
    expected = []
    for pair, monthly_pdf in index_pdf.dropna(subset="index_value").groupby(
        ["country_a", "country_b"]
    ):
        components = monthly_pdf[["idx_weighted", "idx_count", "idx_goldstein"]]
        if len(monthly_pdf) >= 12 and np.ptp(components, axis=0).min() >= 1e-9:
            _, variances, axes = np.linalg.svd(components.corr())
            expected.append((*pair, len(monthly_pdf), *axes[0] ** 2, variances[0] / 3))
    assert_same_rows(learned_component_weights(spark, any_data_dir).collect(), expected)


def make_mixes_df(spark, points):
    return make_df(
        spark, "pair BIGINT, mix ARRAY<DOUBLE>", enumerate(np.asarray(points).tolist())
    )


def test_clustering_matches_brute_force_optimum(spark):
    points = np.random.default_rng(0).dirichlet(np.ones(20), size=7)
    assignments = (
        np.array(labels) for labels in itertools.product(range(4), repeat=len(points))
    )
    min_inertia = min(
        sum(
            points[labels == cluster].var(axis=0).sum() * (labels == cluster).sum()
            for cluster in set(labels)
        )
        for labels in assignments
    )
    clustered_df = cluster_code_distributions(make_mixes_df(spark, points))
    assert np.sum(np.square(collect_column(clustered_df, "distance"))) == approx(
        min_inertia
    )


def test_cluster_count_does_not_exceed_distinct_distributions(spark):
    clustered_df = cluster_code_distributions(
        make_mixes_df(spark, np.eye(20)[[0, 0, 0, 1, 1]])
    )
    assert sorted(Counter(collect_column(clustered_df, "cluster_id")).items()) == [
        (0, 2),
        (1, 3),
    ]


def test_outliers_in_large_dataset_get_separate_clusters(spark):
    inliers = np.random.default_rng(0).dirichlet(np.full(20, 8000), size=20_000)
    clustered_df = cluster_code_distributions(
        make_mixes_df(spark, np.vstack([inliers, np.eye(20)[:3]]))
    )
    min_inertia = inliers.var(axis=0).sum() * len(inliers)
    assert np.sum(np.square(collect_column(clustered_df, "distance"))) == approx(
        min_inertia
    )


def test_distances_are_measured_to_cluster_centroid(spark, data_dir):
    reports_df = read_table(spark, data_dir, "feed_reports")
    counts = connect(data_dir).sql("""
        SELECT least(a1_country, a2_country) AS a, greatest(a1_country, a2_country) AS b, root_code
        FROM feed_reports
        WHERE a1_country <> a2_country AND a || '-' || b SIMILAR TO '[A-Z]{3}-[A-Z]{3}'
          AND root_code SIMILAR TO '0[1-9]|1[0-9]|20'
    """)
    counts = (
        counts.df().value_counts().unstack(fill_value=0).sort_index().sort_index(axis=1)
    )
    distributions = counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 20]

    result = (
        cluster_code_distributions(compute_code_distributions(reports_df))
        .orderBy("country_a", "country_b")
        .collect()
    )
    cluster_ids = [row.cluster_id for row in result]
    distances = np.linalg.norm(
        distributions - distributions.groupby(cluster_ids).transform("mean"), axis=1
    )
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert [row.distance for row in result] == approx(list(distances))
    hostile_shares = distributions.loc[:, "13":"19"].sum(axis=1)
    assert [row.hostile_share for row in result] == approx(list(hostile_shares))
    assert_same_rows(
        cluster_code_distributions(
            compute_code_distributions(reports_df).repartition(3)
        ).collect(),
        result,
    )


def test_topic_model_recovers_synthetic_topics_and_shares(spark):
    fishing_words = [
        "trawler",
        "nets",
        "catch",
        "quota",
        "fishers",
        "lagoon",
        "bait",
        "harbour",
    ]
    navy_words = [
        "frigate",
        "patrol",
        "drill",
        "radar",
        "convoy",
        "cannon",
        "escort",
        "sonar",
    ]
    rng, rows = random.Random(0), []
    for file_date, fishing_count in (("2019-01-05", 240), ("2019-02-05", 60)):
        for i in range(300):
            slug = "-".join(
                rng.sample(fishing_words if i < fishing_count else navy_words, 4)
            )
            url = f"https://a.example/world/the-spratly-latest-{slug}.html?from=feed"
            rows.append(make_report(file_date, source_url=url))
    rows += [
        make_report(source_url=url)
        for url in (None, "radio", "https://a.example/12345")
    ]
    topics_df = monthly_topics(make_df(spark, "feed_reports", rows), topics=2)
    assert collect_column(topics_df.filter("topic_id = -1"), "reports") == [3]
    topic_words = {
        frozenset(words.split())
        for words in collect_column(topics_df, "top_words")
        if words
    }
    assert topic_words == {frozenset(fishing_words), frozenset(navy_words)}
    shares = collect_column(topics_df.filter("top_words LIKE '%trawler%'"), "share")
    assert shares == approx([0.8, 0.2], abs=0.03)


def test_monthly_topic_totals_match_filtered_report_counts(spark, any_data_dir):
    topics_by_month = story_topics(spark, any_data_dir).groupBy(
        F.date_format("month", "yyyyMM")
    )
    reports_by_month = filter_reports(spark, any_data_dir).groupBy(
        F.substring("sqldate", 1, 6)
    )
    assert_same_rows(
        topics_by_month.sum("reports").collect(),
        reports_by_month.agg(F.sum(F.lit(1.0))).collect(),
    )


def test_topics_cover_large_vocabulary_regardless_of_partitioning(spark):
    vocabulary = list(map("".join, itertools.product("bcdfghjklmnpqrstvwxz", repeat=3)))
    rng = random.Random(0)
    slugs = ("-".join(rng.sample(vocabulary[i % 4 :: 4], 5)) for i in range(8000))
    rows = [make_report(source_url=f"https://a.example/{slug}") for slug in slugs]
    reports_df = make_df(spark, "feed_reports", rows)
    topics = monthly_topics(reports_df).collect()
    assert sum(row.reports for row in topics if row.topic_id >= 0) == approx(8000)
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert_same_rows(monthly_topics(reports_df.repartition(5)).collect(), topics)


def collect_normalized_names(spark, spellings):
    return set(
        collect_column(
            with_normalised_names(make_df(spark, "action_geo STRING", zip(spellings))),
            "name",
        )
    )


@pytest.mark.parametrize(
    "spellings",
    [
        [
            "South China Sea",
            "SOUTH-CHINA  SEA ",
            "S. China Sea",
            "south_china sea (general)",
        ],
        ["Spratly Waters", "Ｓｐｒａｔｌｙ Waters", "Sprätly"],
        ["Second Thomas Shoal", "2nd Thomas Shoal (approx.)"],
    ],
)
def test_spelling_variants_normalise_to_same_name(spark, spellings):
    assert len(collect_normalized_names(spark, spellings)) == 1


def test_different_places_normalise_to_distinct_names(spark):
    names = [
        "East China Sea",
        "South China Sea",
        "Reed Bank",
        "Reed Bank, Essex",
        *"礁岛?-",
    ]
    assert len(collect_normalized_names(spark, names)) == len(names)


def test_typos_match_only_a_much_more_frequent_nearby_name(spark):
    canonical_name = "Scarborough Shoal"
    distant_coords = {"action_lat": "54.3", "action_long": "-0.4"}
    rows = [
        make_report(action_geo=name)
        for name in [canonical_name, "Platform No 12", "Mischief Reef"] * 10
    ]
    rows += [make_report(action_geo="Mischief Reed")] * 9
    typos = [
        "Scarborogh Shoal",
        "Scarborough Shaol",
        "Scarborrough Shoal",
        "Skarborough Shoal",
    ]
    rows += [make_report(action_geo=name) for name in [*typos, "Platform No 13", None]]
    rows.append(make_report(action_geo="Scarborough Shoals", **distant_coords))
    aliases_df = build_place_aliases(make_df(spark, "feed_reports", rows)).filter(
        "match_kind <> 'canonical'"
    )
    assert_same_rows(
        aliases_df.collect(),
        [(typo, canonical_name, "slip", 1, 14, 5) for typo in typos],
    )


def test_stop_word_disambiguates_distant_places_and_aliases_resolve_transitively(spark):
    inland_coords = {"action_lat": "54.3", "action_long": "-0.4"}
    rows = [
        make_report(action_geo=name, **inland_coords)
        for name in ("Scarborough", "Scarborough (general)")
    ]
    offshore_counts = {"Scarborough Waters": 3, "SCARBOROUGH WATERS": 1}
    typo_chain_counts = {
        "Mischief Reef": 125,
        "Mischef Reef": 25,
        "Mischef Ref": 5,
        "Mschef Ref": 1,
    }
    rows += [
        make_report(action_geo=name)
        for name in Counter(offshore_counts | typo_chain_counts).elements()
    ]
    aliases_df = build_place_aliases(make_df(spark, "feed_reports", rows))
    assert dict(aliases_df.select("action_geo", "canonical_geo").collect()) == {
        **dict.fromkeys(("Scarborough", "Scarborough (general)"), "Scarborough"),
        **dict.fromkeys(offshore_counts, "Scarborough Waters"),
        **dict.fromkeys(typo_chain_counts, "Mischief Reef"),
    }


def test_every_spelling_resolves_to_a_canonical_name(spark, any_data_dir):
    aliases = resolve_place_aliases(spark, any_data_dir).collect()
    spelling_counts = connect(any_data_dir).sql("""
        SELECT action_geo, count(*)
        FROM (SELECT action_geo FROM feed_reports UNION ALL SELECT action_geo FROM event_store)
        WHERE action_geo IS NOT NULL GROUP BY ALL
    """)
    assert_same_rows(
        [(row.action_geo, row.reports) for row in aliases], spelling_counts.fetchall()
    )
    canonical_by_alias = {row.action_geo: row.canonical_geo for row in aliases}
    assert all(canonical_by_alias[name] == name for name in canonical_by_alias.values())


def test_resolving_place_aliases_deduplicates_events(spark, tmp_path):
    places = ["Reed Bank", "REED-BANK", "Reed Bank (general)", "Natuna", None]
    data_dir = write_tables(
        tmp_path,
        event_store=[stored(action_geo=place) for place in places],
        day_ledger=[(1, day("2019-03-02"), 100, "ok")],
    )
    (month_row,) = place_alias_effect(spark, data_dir).collect()
    assert (month_row.old_events, month_row.new_events) == (5, 3)

import pytest
from pytest import approx

from tests.builders import collect_column, day, events, make_df, stored
from tidegauge import IndexSettings, Settings, Weights
from tidegauge.dataset import History
from tidegauge.operators.index import COMPONENTS, build_index, build_series_indices

# February has no events, and April has no volume.
REPORTS = [
    stored("2019-01-10", root_code="13", goldstein=-4.0),
    stored("2019-01-20", root_code="19", goldstein=-10.0),
    stored("2019-03-10", root_code="15", goldstein=-7.0),
    stored("2019-04-10", root_code="19", goldstein=-10.0),
    stored("2019-05-10", root_code="16", goldstein=-7.0),
    stored("2019-05-31", root_code="17", goldstein=-7.0),
]
VOLUME = {
    "2019-01": 100_000,
    "2019-02": 100_000,
    "2019-03": 100_000,
    "2019-05": 200_000,
}


def make_volume_df(spark, totals):
    rows = [(day(f"{month}-01"), total) for month, total in totals.items()]
    return make_df(spark, "month DATE, feed_total BIGINT", rows)


def build_test_index(spark, reports=REPORTS, volume=VOLUME, **settings):
    return build_index(
        events(spark, reports), make_volume_df(spark, volume), IndexSettings(**settings)
    )


def test_index_matches_worked_example(spark):
    index = build_test_index(spark).orderBy("month").toArrow().to_pydict()
    assert [month.month for month in index["month"]] == [1, 2, 3, 5]
    assert index["idx_count"] == approx([200, 0, 100, 100])
    assert index["idx_weighted"] == approx([225, 0, 75, 100])
    assert index["idx_goldstein"] == approx([100, None, 100, 100])
    assert index["index_value"] == approx([192.5, None, 87.5, 100])
    assert index["index_smooth"] == approx([192.5, 192.5, 140, 93.75])
    assert index["category"] == ["Severe", "Severe", "Low", "Medium"]
    assert index["code_19"] == [1, 0, 0, 0]


def test_monthly_aggregates_across_root_codes(spark):
    counts = {"13": 16, "14": 0, "15": 11, "16": 0, "17": 5, "18": 2, "19": 21}
    reports = [
        stored("2019-01-15", root_code=code, action_geo=f"place {i}")
        for code, count in counts.items()
        for i in range(count)
    ]
    row = build_test_index(spark, reports, {"2019-01": 4_746_452}).first()
    assert (row.conflict_events, row.weighted_events) == approx((55, 122.6))
    assert (row.events_per_100k, row.weighted_per_100k) == approx((1.158760, 2.582982))
    assert {code: row[f"code_{code}"] for code in counts} == counts


def test_months_without_events_can_have_null_category(spark):
    index_df = build_test_index(spark, null_category=None)
    assert collect_column(index_df, "category") == ["Severe", None, "Low", "Medium"]


def test_weights_smoothing_and_cut_quantiles_are_configurable(spark):
    index_df = build_test_index(
        spark, weights=Weights(1, 0, 0), smoothing_rows=1, cut_quantiles=(0, 0.5, 1)
    )
    assert collect_column(index_df, "index_smooth") == approx([225, None, 75, 100])
    assert collect_column(index_df, "category") == [
        "Severe",
        "Severe",
        "Medium",
        "High",
    ]


def test_missing_base_year_falls_back_to_full_series(spark):
    assert collect_column(
        build_test_index(spark, base_year=1999), "idx_count"
    ) == approx([200, 0, 100, 100])


def test_zero_baseline_falls_back_to_full_series_then_null(spark):
    volume = {"2019-12": 10, "2020-01": 10}
    reports = [
        stored("2019-12-01", goldstein=0.0),
        stored("2020-01-01", goldstein=-4.0),
    ]
    assert collect_column(
        build_test_index(spark, reports, volume), "idx_goldstein"
    ) == approx([0, 200])
    assert collect_column(
        build_test_index(spark, reports[:1], volume), "idx_goldstein"
    ) == [None]


def test_tied_months_share_category_despite_floating_point_error(spark):
    scores = {"2019-01": (-9.9, 9.1), "2019-02": (-0.4, -0.4), "2019-03": (-5.3, 4.5)}
    reports = [
        stored(f"{month}-0{day_of_month}", goldstein=score)
        for month, month_scores in scores.items()
        for day_of_month, score in enumerate(month_scores, 1)
    ]
    index_df = build_test_index(
        spark, reports, dict.fromkeys(scores, 10), weights=Weights(0, 0, 1)
    )
    assert len(set(collect_column(index_df, "index_value"))) > 1
    assert set(collect_column(index_df, "category")) == {"Severe"}


def test_series_indices_are_computed_independently(spark):
    japan_reports = [
        stored("2019-03-01", a2_country="JPN"),
        stored("2019-05-01", a2_country="JPN"),
    ]
    indices_df = build_series_indices(
        events(spark, REPORTS + japan_reports),
        make_volume_df(spark, VOLUME),
        ["counterpart"],
    )
    philippines_df, japan_df = (
        indices_df.filter(indices_df.counterpart == code) for code in ("PHL", "JPN")
    )
    assert collect_column(philippines_df, "index_value", "month") == approx(
        [192.5, None, 87.5, 100]
    )
    assert collect_column(japan_df, "idx_count", "month") == approx([400 / 3, 200 / 3])


def test_components_average_100_in_base_year(spark, data_dir):
    base_year_df = History(spark, data_dir).index().filter("year(month) = 2019")
    assert tuple(base_year_df.groupBy().avg(*COMPONENTS).first()) == approx(
        (100, 100, 100)
    )


def test_settings_from_dict_overrides_defaults():
    config = {"filters": {"keywords": ["a"]}, "index": {"weights": {"count": 1}}}
    settings = Settings.from_dict(config)
    assert (settings.filters.keywords, settings.filters.focal) == (("a",), "CHN")
    assert settings.index.weights == Weights(0.5, 1, 0.2)


@pytest.mark.parametrize(
    "document",
    [
        {"filter": {}},
        {"index": {"smoothing_rows": 0}},
        {"index": {"cut_quantiles": [0.9, 0.5, 1]}},
    ],
)
def test_settings_from_dict_rejects_invalid_config(document):
    with pytest.raises(ValueError):
        Settings.from_dict(document)

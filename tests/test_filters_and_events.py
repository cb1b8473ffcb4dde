import math

import pytest

from tests.builders import collect_column, day, events, make_df, make_report, stored
from tidegauge import FilterSettings, IndexSettings
from tidegauge.operators.events import merge_into_events, parse_measures, score_events
from tidegauge.operators.filters import keep_reports, with_filter_progress

# (field overrides for a report dated 2019-03-02, number of the four filter stages it passes)
FILTER_CASES = [
    ({}, 4),
    ({"root_code": "12"}, 0),
    ({"root_code": "20"}, 0),
    ({"root_code": " 13"}, 0),
    ({"root_code": None}, 0),
    ({"a1_country": "PHL", "a2_country": "CHN"}, 4),
    ({"a2_country": "CHN"}, 1),
    ({"a1_country": "USA"}, 1),
    ({"a1_country": "chn"}, 1),
    ({"a2_country": "FRA"}, 1),
    ({"a2_country": None}, 1),
    ({"action_geo": None, "source_url": "https://example.org/SPRATLY-news"}, 4),
    ({"action_geo": "Beijing", "source_url": "https://example.org/south-china-sea"}, 2),
    ({"action_geo": "Scarborough, Ontario", "source_url": None}, 4),
    ({"action_geo": "South China", "source_url": "sea bulletin"}, 4),
    ({"action_geo": None, "source_url": None}, 2),
    ({"sqldate": "20190101"}, 4),
    ({"sqldate": "20181231"}, 3),
    ({"sqldate": "20190303"}, 3),
    ({"sqldate": "20190230"}, 3),
    ({"sqldate": None}, 3),
]


def test_each_filter_stage_drops_expected_reports(spark):
    feed_df = make_df(
        spark,
        "feed_reports",
        [make_report(**overrides) for overrides, _ in FILTER_CASES],
    )
    assert collect_column(with_filter_progress(feed_df), "tests_passed") == [
        passed for _, passed in FILTER_CASES
    ]
    expected_row_seqs = [
        row_seq for row_seq, (_, passed) in enumerate(FILTER_CASES, 1) if passed == 4
    ]
    assert collect_column(keep_reports(feed_df), "row_seq") == expected_row_seqs


@pytest.mark.parametrize("emptied", ["root_codes", "counterparts", "keywords"])
def test_empty_filter_list_matches_no_reports(spark, emptied):
    feed_df = make_df(spark, "feed_reports", [make_report()])
    assert keep_reports(feed_df, FilterSettings(**{emptied: ()})).isEmpty()


def test_custom_filter_settings_are_applied(spark):
    filters = FilterSettings(("04",), "NOR", ("ISL",), ("Jan Mayen",), max_lag_days=1)
    arctic_fields = {
        "a1_country": "ISL",
        "a2_country": "NOR",
        "action_geo": "JAN MAYEN",
    }
    rows = [make_report(), make_report(root_code="04", **arctic_fields)]
    rows.append(make_report(root_code="04", sqldate="20190228", **arctic_fields))
    assert collect_column(
        keep_reports(make_df(spark, "feed_reports", rows), filters), "row_seq"
    ) == [2]


@pytest.mark.parametrize("partitions", [1, 3])
def test_merge_takes_first_non_null_values_by_file_date_then_row_seq(spark, partitions):
    late_fields = {
        "file_date": day("2019-03-05"),
        "action_lat": "12",
        "source_url": "late",
    }
    rows = [
        make_report(action_geo=None, goldstein="-7", num_mentions="0", **late_fields),
        make_report(
            action_geo=None,
            goldstein="-4",
            num_mentions="2",
            action_lat=None,
            source_url="u1",
        ),
        make_report(
            action_geo=None,
            goldstein="x",
            num_mentions=None,
            action_lat="10",
            source_url="u2",
        ),
        make_report(
            action_geo=None, goldstein="-10", num_mentions="5", action_lat="11"
        ),
        make_report(
            action_geo=None, a1_country="PHL", a2_country="CHN", goldstein=None
        ),
    ]
    reports_df = parse_measures(make_df(spark, "feed_reports", rows)).repartition(
        partitions
    )
    merged, swapped = merge_into_events(reports_df).orderBy("a1_country").collect()
    assert (merged.goldstein, merged.num_mentions, merged.reports) == (-7.0, 8, 4)
    assert (merged.action_lat, merged.source_url) == ("10", "u1")
    assert merged.file_date == day("2019-03-02")
    assert (swapped.goldstein, swapped.reports) == (None, 1)


def test_events_require_valid_date_and_finite_score(spark):
    rows = [
        stored(goldstein=math.nan),
        stored(goldstein=-6.0, num_mentions=None),
        stored(action_geo="unscored", goldstein=math.inf),
        stored(sqldate="2019032"),
    ]
    (event,) = events(spark, rows).collect()
    assert (event.event_id, event.goldstein, event.num_mentions) == (1, -6.0, 5)
    assert (event.counterpart, event.severity) == ("PHL", 3.5)


def test_unmapped_root_codes_use_default_severity(spark):
    store_df = make_df(
        spark, "event_store", [stored(root_code="13"), stored(root_code="19")]
    )
    settings = IndexSettings(severities={"13": 2}, default_severity=0.5)
    assert collect_column(score_events(store_df, settings), "severity") == [2.0, 0.5]

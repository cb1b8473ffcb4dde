import csv
from pathlib import Path

import pytest

from tests.builders import collect_column, day, make_df, make_report, write_tables
from tests.compare import assert_matches_sql
from tests.plain_state import (
    NEW_INDEX_SQL,
    NEW_STATE_TABLES,
    build_state_after_daily_run,
)
from tidegauge.dataset import Inputs
from tidegauge.definitions import load_sql_definition
from tidegauge.plans.serving import refresh_dashboard, serve_panels
from tidegauge.plans.updates import publish_index, run_update
from tidegauge.plans.watches import watch_code_counts
from tidegauge.settings import RunWindow
from tidegauge.sources.feeds import ReportFeed
from tidegauge.sources.published import INDEX_TYPES, NoIndex
from tidegauge.vocabulary import HOSTILE_CODES

PIVOTED_PANELS_SQL = f"""
    WITH smoothed AS (
        SELECT view_id, month,
               max(smoothed) FILTER (component = 'idx_weighted') AS smooth_weighted,
               max(smoothed) FILTER (component = 'idx_count') AS smooth_count,
               max(smoothed) FILTER (component = 'idx_goldstein') AS smooth_goldstein
        FROM ({load_sql_definition("dashboard_components", **NEW_STATE_TABLES)}) GROUP BY ALL)
    SELECT s.view_id, s.month, i.conflict_events, s.index_value, s.index_smooth, s.category,
           smooth_weighted, smooth_count, smooth_goldstein, r.run_start,
           code_13 + code_14 + code_15 + code_16 + code_17 + code_18 + code_19 AS coded_events,
           data_through, stale
    FROM ({load_sql_definition("dashboard_series", **NEW_STATE_TABLES)}) s
    JOIN smoothed USING (view_id, month)
    JOIN ({NEW_INDEX_SQL}) i USING (month)
    JOIN ({load_sql_definition("dashboard_headline", **NEW_STATE_TABLES)}) USING (view_id)
    ASOF JOIN ({load_sql_definition("dashboard_category_runs", **NEW_STATE_TABLES)}) r
        ON r.view_id = s.view_id AND s.month >= r.run_start
"""


@pytest.fixture
def views(spark):
    return make_df(
        spark, "view_requests", [(1, day("2019-02-02"), None, None, 0.5, 0.3, 0.2)]
    )


def test_refreshed_dashboard_matches_all_panels_of_updated_index(spark, any_data_dir):
    _, connection = build_state_after_daily_run(any_data_dir)
    assert_matches_sql(
        refresh_dashboard(spark, any_data_dir), connection, PIVOTED_PANELS_SQL
    )


def test_index_path_is_stable_and_served_panels_are_snapshots(spark, state, views):
    feed = ReportFeed(
        make_df(
            spark,
            "feed_reports",
            [make_report("2019-01-31"), make_report("2019-02-01")],
        )
    )
    index_path = Path(state.index.file)
    contents = []
    snapshots = []
    for run_date in ("2019-02-01", "2019-02-02", "2019-02-02"):
        run_update(feed, state, RunWindow(day(run_date), day("2019-01-31")))
        contents.append(index_path.read_text())
        snapshots.append(serve_panels(views, str(index_path)))
    assert contents[0] != contents[1] == contents[2]
    assert [panels.series.count() for panels in snapshots] == [1, 2, 2]
    assert collect_column(snapshots[-1].code_series, "label") == ["19: Fight"] * 2


def test_publish_repairs_truncated_index_file(state):
    publish_index(state)
    index_path = Path(state.index.file)
    original_content = index_path.read_text()
    index_path.write_text(original_content[:10])
    publish_index(state)
    assert index_path.read_text() == original_content


def test_missing_index_raises_and_empty_index_is_logged(state, views, caplog):
    with pytest.raises(NoIndex):
        serve_panels(views, state.index.file)
    publish_index(state)
    assert all(panel.isEmpty() for panel in serve_panels(views, state.index.file))
    assert "is empty" in caplog.text


def test_each_profile_is_published_with_its_own_code_columns(spark, tmp_path):
    base_profile = {
        "focal": "CHN",
        "counterparts": ["PHL"],
        "keywords": ["spratly"],
        "max_lag_days": 60,
    }
    custom_codes = ["20", "4", "04", None, "20", ' a,"b" ']
    profiles = [
        base_profile | {"root_codes": codes, "severities": [], "base_year": 2019}
        for codes in (list(HOSTILE_CODES), custom_codes, [])
    ]
    reports = [
        make_report("2019-01-05"),
        make_report("2019-01-05", root_code="20"),
        make_report("2019-01-05", root_code="04", event_code="200"),
        make_report("2019-02-05", root_code="01"),
        make_report("2019-03-05", root_code="04"),
    ]
    data_dir = write_tables(tmp_path, feed_reports=reports, watch_profiles=profiles)
    assert (
        watch_code_counts(spark, Inputs(data_dir, results=f"{tmp_path}/kept")).count()
        == 7 + 4 * 3
    )

    files = sorted(tmp_path.glob("kept/watches/indices/*/part-*"))
    assert [file.parent.name for file in files] == ["profile_id=1", "profile_id=2"]
    default_rows, custom_rows = (
        list(csv.reader(file.read_text().splitlines())) for file in files
    )
    assert default_rows[0] == list(INDEX_TYPES)
    assert len({len(row) for row in custom_rows}) == 1
    assert [[row[0], *row[-4:]] for row in custom_rows] == [
        ["month", 'code_ a,"b" ', "code_04", "code_20", "code_4"],
        ["2019-01-01", "0", "0", "1", "0"],
        ["2019-02-01", "0", "0", "0", "0"],
        ["2019-03-01", "0", "1", "0", "0"],
    ]

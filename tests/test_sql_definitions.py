"""Tests that every query with a SQL definition returns the same rows as that definition."""

import pytest

from tests.builders import write_tables
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tidegauge.catalog import QUERIES
from tidegauge.definitions import has_sql_definition, load_sql_definition


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(spark, any_data_dir, name):
    result_df = QUERIES[name](spark, any_data_dir)
    assert_matches_sql(result_df, connect(any_data_dir), load_sql_definition(name))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_sql_definition(name)]
)
def test_query_without_sql_definition_handles_empty_input(spark, tmp_path, name):
    rows = QUERIES[name](spark, write_tables(tmp_path)).collect()
    expected_counts = {
        "classify_pending_days": 1868,
        "replay_daily_schedule": 40,
        "update_run_summary": 1,
    }
    assert len(rows) == expected_counts.get(name, 0)


@pytest.mark.parametrize(
    "other", [[], [(1, 2.0)] * 2, [(1, 2.00001)], [(1, None)], [(2, 2.0)]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)

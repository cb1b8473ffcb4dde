"""Tests for the physical plan properties that the queries need in order to scale."""

import re
from types import SimpleNamespace

import pytest

from tidegauge.catalog import QUERIES
from tidegauge.runtime import TempTables, create_temp_dir
from tidegauge.sources.folders import Folder


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_filter_reports_pushes_down_predicates_without_shuffle(plan_of):
    plan = plan_of("filter_reports")
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert (
        "In(root_code" in pushed_filters and "EqualTo(a1_country,CHN)" in pushed_filters
    )
    assert "Exchange" not in extract_operators(plan)
    assert plan.count("lower(") == 1


def test_lines_are_split_once_without_python_udfs(plan_of):
    plan = plan_of("scan_feed_lines")
    assert plan.count(" split(") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_raw_lines_are_not_shuffled(plan_of):
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", plan_of("scan_feed_lines"))
    assert "line_id#" in shuffle_input and not re.search(r"\bline#", shuffle_input)


def test_monthly_rates_prunes_url_and_coordinate_columns(plan_of):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of("monthly_rates")))
    assert "goldstein" in read_schemas and not re.search(
        "source_url|action_lat", read_schemas
    )


@pytest.mark.parametrize(
    "name",
    [
        "counterpart_index",
        "dashboard_code_series",
        "escalation_episodes",
        "event_cube",
        "feed_quality_report",
        "filter_funnel",
        "index_confidence_bands",
        "index_vintages",
        "keyword_yield",
        "outlet_dependence",
        "report_lag_profile",
        "response_times",
        "review_sample",
        "rolling_daily_index",
        "top_events_per_month",
    ],
)
def test_fact_table_is_scanned_once_without_cartesian_or_nested_loop_joins(
    plan_of, name
):
    plan = plan_of(name)
    assert len(re.findall(r"Location: .*(?:feed_reports|event_store)", plan)) == 1
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan)
    )


def test_temp_dirs_are_created_under_checkpoint_dir(spark):
    assert create_temp_dir(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temp_tables_are_deleted_on_release_or_context_exit(spark, tmp_path):
    with TempTables(spark, "trial") as temp_tables:
        first_df = temp_tables.write(spark.range(1))
        second_df = temp_tables.write(spark.range(2))
        files = [Folder(spark, df.inputFiles()[0]) for df in (first_df, second_df)]
        temp_tables.release(first_df)
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_temporary()


def test_create_temp_dir_requires_checkpoint_dir_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_temp_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "trial")

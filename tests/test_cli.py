import json

import pandas as pd
import pytest

from tests.builders import (
    make_archive,
    collect_column,
    make_report,
    stored,
    write_tables,
)
from tidegauge.catalog import QUERIES
from tidegauge.cli import main
from tidegauge.plans.serving import DashboardPanels
from tidegauge.sources.state import StateFolder


@pytest.fixture
def run(spark, state, capsys):
    """Run a CLI command against the test's state folder and return its stdout and stderr."""

    def run_command(name, *args, status=0):
        assert main([name, "--state", state.path, *map(str, args)]) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for day, country in (("2019-01-31", "PHL"), ("2019-02-01", "USA")):
        archive = make_archive(
            day, make_report(day, a2_country=country), make_report(day, root_code="04")
        )
        (landing_dir / archive["file_name"]).write_bytes(archive["content"])
    return landing_dir


def test_update_show_and_refilter(run, state, landing, tmp_path, caplog):
    source_args = (
        "--archives",
        landing,
        "--start",
        "2019-01-30",
        "--run-date",
        "2019-02-03",
    )
    assert "2019-02-02" in run("update", *source_args)
    assert collect_column(state.index.read(), "feed_total") == [2, 2]

    output = run("show", "--weights", 1, 0, 0, "--start", "2019-02-01")
    assert "|2019-02-01|" in output and "|2019-01-01|" not in output
    assert "code_19" in output and "run_start" in output
    assert "No month" in run("show", "--end", "2018-12-31", status=1)

    settings_path = tmp_path / "settings.json"
    overrides = {"filters": {"counterparts": ["USA"]}, "index": {"base_year": 2010}}
    settings_path.write_text(json.dumps(overrides))
    run("refilter", *source_args, "--settings", settings_path)
    assert collect_column(state.store(), "a2_country") == ["USA"]
    assert "no month in 2010" in caplog.text
    assert f"{state.path}/saves/00000002" in run("compact")


def test_empty_archive_is_marked_missing_and_does_not_block_later_days(
    run, state, landing
):
    (landing / "20190130.export.CSV.zip").touch()
    run(
        "update",
        "--archives",
        landing,
        "--start",
        "2019-01-30",
        "--run-date",
        "2019-02-02",
    )
    assert collect_column(state.ledger(), "status") == ["missing", "ok", "ok"]


def test_named_queries_read_updated_state(spark, run, state, landing, tmp_path):
    source_args = ("--archives", landing, "--run-date", "2019-02-02")
    run("update", *source_args, "--start", "2019-01-31")
    run(
        "query",
        "dashboard_series",
        "--start",
        "2019-02-01",
        "--out",
        tmp_path / "series",
    )
    assert collect_column(
        spark.read.parquet(str(tmp_path / "series")), "index_value"
    ) == [100]
    assert "USA" in run("query", "counterpart_index")
    assert "2019-01-01" in run("query", "ledger_coverage")
    assert "feed_reports" in run("query", "filter_funnel", status=1)
    run("query", "rebuild_index", "--keep", tmp_path / "kept")
    assert StateFolder(spark, tmp_path / "kept" / "state").index.read().count() == 2
    assert [line[:8] for line in run("export").splitlines()] == [
        "month,co",
        "2019-01-",
        "2019-02-",
    ]
    assert "state is unchanged" in run(
        "refilter", *source_args, "--start", "2019-02-01", status=1
    )


def test_fails_on_missing_or_empty_index(run, tmp_path):
    assert "Run an update first" in run("show", status=1)
    assert "no index" in run("serve", "--out", tmp_path / "panels", status=1)
    run("rebuild")
    assert "is empty" in run("serve", "--out", tmp_path / "panels", status=1)


def test_serve_writes_every_panel(spark, run, landing, tmp_path):
    run(
        "update",
        "--archives",
        landing,
        "--start",
        "2019-01-31",
        "--run-date",
        "2019-02-02",
    )
    run("serve", "--start", "2019-02-01", "--out", tmp_path / "panels")
    row_counts = DashboardPanels(
        *(
            len(pd.read_parquet(tmp_path / "panels" / name))
            for name in DashboardPanels._fields
        )
    )
    assert row_counts == DashboardPanels(
        1, 1, components=3, category_runs=1, code_series=2, details=1, overview=1
    )


def test_replay_starts_from_saved_state_without_modifying_it(
    run, state, landing, tmp_path
):
    run(
        "update",
        "--archives",
        landing,
        "--start",
        "2019-01-31",
        "--run-date",
        "2019-02-02",
    )
    date_args = (
        "--start",
        "2019-01-31",
        "--first",
        "2019-02-03",
        "--last",
        "2019-02-04",
    )
    output = run(
        "replay", "--data", write_tables(tmp_path), *date_args, "--at", "06:00"
    )
    assert output.count("|2019-02-02|") == 2
    assert state.saves() == [1]


def test_stream_from_landed_files(run, state, landing):
    run("stream", "--archives", landing, "--files-per-batch", 1)
    assert state.saves() == [1, 2]
    assert collect_column(state.index.read(), "feed_total") == [2, 2]


def test_migrates_loosely_typed_history(run, state, tmp_path):
    store_path = tmp_path / "events.parquet"
    ledger_path = tmp_path / "totals.csv"
    pd.DataFrame([stored(file_date="2019-03-02", num_mentions=7.0)]).to_parquet(
        store_path
    )
    ledger_path.write_text(
        "day,rows,state\n2019-03-02 00:00:00,50.0,ok\n2019-03-02,0,missing\n"
    )
    run("migrate", "--store", store_path, "--ledger", ledger_path)
    (month,) = state.index.read().collect()
    assert (month.total_mentions, month.feed_total) == (7, 50)

    index_path = tmp_path / "index.csv"
    column_mapping_path = tmp_path / "names.json"
    index_path.write_text(run("export").replace("index_value", "level"))
    column_mapping_path.write_text(json.dumps({"index": {"level": "index_value"}}))
    file_args = ("--store", store_path, "--ledger", ledger_path, "--index", index_path)
    assert "true|" in run("migrate", *file_args, "--names", column_mapping_path)


def test_named_query_writes_parquet(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        main(["query", "keyword_yield", "--data", data_dir, "--out", output_path]) == 0
    )
    assert spark.read.parquet(output_path).count() == 20


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())

"""Streaming tests with explicit micro-batch boundaries. Each batch runs twice to simulate crash recovery."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import (
    make_archive,
    collect_column,
    day,
    make_df,
    line,
    make_report,
    stored,
    write_tables,
)
from tidegauge.dataset import create_state_from_history
from tidegauge.schemas import INPUT_TABLES
from tidegauge.sources.folders import Folder
from tidegauge.streaming import tables
from tidegauge.streaming.index import IndexStream
from tidegauge.streaming.monitors import EpisodeStream, SurgeAlertStream
from tidegauge.streaming.reports import (
    DailyVolumeStream,
    FilteredReportStream,
    MergedEventStream,
    WatchMatchStream,
    stream_filter_lines,
)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that appends rows to the landing directory and processes them twice.

    The last checkpoint commit is deleted after the first run to force a replay of that batch.
    The job's tables are compacted before every second batch.
    """
    monkeypatch.setattr(tables, "BATCHES_PER_COMPACTION", 2)
    landing_dir = str(tmp_path / "landing")

    def run_and_replay_batch(job, table_name, rows):
        make_df(spark, table_name, rows).write.mode("append").parquet(landing_dir)
        stream_df = spark.readStream.schema(INPUT_TABLES[table_name]).parquet(
            landing_dir
        )
        job.catch_up(stream_df)
        commits_dir = Path(job.folder, "checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / file_name).unlink(missing_ok=True)
        job.catch_up(stream_df)
        assert (commits_dir / f"{last_batch_id}").exists()
        return job.result()

    return run_and_replay_batch


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_redelivered_lines_are_deduplicated(spark, folder, deliver):
    def make_lines(*line_ids):
        return [
            (line_id, "20190302.export.CSV", line(make_report()))
            for line_id in line_ids
        ]

    job = FilteredReportStream(spark, folder)
    malformed_lines = [(8, "stray", "x"), (9, "20190302.export.CSV", '"')]
    deliver(job, "feed_lines", make_lines(1, 1, 2) + malformed_lines)
    assert collect_column(deliver(job, "feed_lines", make_lines(2, 3)), "line_id") == [
        1,
        2,
        3,
    ]


def test_state_store_uses_rocksdb_and_session_shuffle_partitions(
    spark, folder, deliver
):
    original_conf = spark.conf.getAll
    deliver(MergedEventStream(spark, folder), "feed_reports", [make_report()])
    offset_metadata = json.loads(
        Path(folder, "checkpoint", "offsets", "0").read_text().split("\n")[1]
    )
    assert offset_metadata["conf"]["spark.sql.shuffle.partitions"] == "8"
    assert (
        "RocksDB"
        in offset_metadata["conf"]["spark.sql.streaming.stateStore.providerClass"]
    )
    assert spark.conf.getAll == original_conf


def test_line_replay_splits_duplicates_across_batches(spark, data_dir, monkeypatch):
    batch_paths = []
    monkeypatch.setattr(
        Folder, "move_to", lambda batch_dir, _: batch_paths.append(batch_dir.path)
    )
    monkeypatch.setattr(FilteredReportStream, "catch_up", lambda *_: None)
    stream_filter_lines(spark, data_dir)
    first_ids, second_ids, _ = (
        set(collect_column(spark.read.parquet(path), "line_id")) for path in batch_paths
    )
    assert first_ids & second_ids


def test_compaction_keeps_only_latest_row_per_key(spark, folder):
    table = tables.UpsertTable(spark, folder, "name STRING, value INT", ["name"])
    for batch_id, rows in enumerate([[("a", 1), (None, 2)], [(None, 3)], [("a", 4)]]):
        table.upsert(make_df(spark, table.schema, rows), batch_id)
    table.compact()
    assert set(table.versions().collect()) == {("a", 4, 2), (None, 3, 1)}
    assert table.superseded_paths() == [folder]


def test_watch_match_returns_first_matching_keyword_in_original_case(
    spark, folder, deliver
):
    keywords = ["reef", "ISLANDS", "spratly"]
    profile = (7, "CHN", ["CHN", "CHN"], keywords, ["19", "19"], [], 60, 2019)
    job = WatchMatchStream(
        spark, folder, profiles=make_df(spark, "watch_profiles", [profile])
    )
    matches_df = deliver(
        job, "feed_reports", [make_report(a2_country="CHN", sqldate="20190301")]
    )
    assert matches_df.collect() == [(7, 1, day("2019-03-02"), 1, "ISLANDS")]


def test_late_report_updates_first_value_and_mean_aggregates(spark, folder, deliver):
    job = MergedEventStream(spark, folder)
    initial_reports = [
        make_report(row_seq=5, goldstein="-4"),
        make_report(row_seq=6, goldstein="-6"),
    ]
    deliver(
        job, "feed_reports", [row | {"event_code": None} for row in initial_reports]
    )
    late_report = make_report(
        row_seq=1, event_code=None, source_url="first", action_lat=None
    )
    (event,) = deliver(job, "feed_reports", [late_report]).collect()
    assert (event.goldstein, event.reports) == (pytest.approx(-20 / 3), 3)
    assert (event.source_url, event.action_lat) == ("first", "10.0")


def test_late_report_updates_month_to_date_totals(spark, folder, deliver):
    job = DailyVolumeStream(spark, folder)
    deliver(job, "feed_reports", [make_report("2019-03-31"), make_report("2019-04-01")])
    daily_df = deliver(job, "feed_reports", [make_report("2019-03-01", root_code="04")])
    assert collect_column(daily_df, "month_total") == [1, 2, 1]
    assert collect_column(daily_df, "kept_per_100k") == [0, 50_000, 100_000]


def test_late_reports_retract_and_raise_alerts(spark, folder, deliver):
    def make_reports(count, days_earlier):
        return [make_report(day("2019-03-31") - timedelta(days_earlier))] * count

    def deliver_and_collect_alerts(rows):
        return deliver(job, "feed_reports", rows).select("recent", "earlier").collect()

    job = SurgeAlertStream(spark, folder)
    assert deliver_and_collect_alerts(
        make_reports(10, 0) + make_reports(7, 7) + make_reports(2, 35)
    ) == [(10, 7)]
    assert deliver_and_collect_alerts(make_reports(7, 34)) == []
    assert deliver_and_collect_alerts(make_reports(1, 6)) == [(11, 14)]


def test_late_report_merges_two_episodes(spark, folder, deliver):
    def deliver_and_collect_episodes(*rows):
        episodes = sorted(deliver(job, "feed_reports", rows).collect())
        return [
            (row.start_date.day, row.end_date.day, row.reports, row.peak_code)
            for row in episodes
        ]

    def report_on(day_of_month, root_code="13"):
        return make_report(f"2019-03-{day_of_month:02d}", root_code=root_code)

    job = EpisodeStream(spark, folder)
    separate_episodes = [(2, 2, 1, "13"), (16, 16, 1, "17"), (24, 24, 1, "13")]
    assert (
        deliver_and_collect_episodes(report_on(2), report_on(16, "17"), report_on(24))
        == separate_episodes
    )
    assert deliver_and_collect_episodes(report_on(9)) == [
        (2, 16, 3, "17"),
        (24, 24, 1, "13"),
    ]
    assert deliver_and_collect_episodes(report_on(1), report_on(24, "19")) == [
        (1, 16, 4, "17"),
        (24, 24, 2, "19"),
    ]


def test_index_stream_accumulates_archives_for_the_same_day(spark, tmp_path, deliver):
    history_dir = write_tables(
        tmp_path,
        event_store=[stored("2019-03-01"), stored("2019-03-02", num_mentions=1000)],
        day_ledger=[(1, day("2019-03-01"), 10, "ok")],
    )
    job = IndexStream(spark, create_state_from_history(spark, history_dir).path)
    already_ingested = make_archive("2019-03-01", make_report("2019-03-01"))
    first_archive = make_archive(
        "2019-03-02", make_report(), make_report(root_code="04"), archive_id=9
    )
    deliver(
        job,
        "feed_archives",
        [already_ingested, first_archive, make_archive("2019-03-03", content=None)],
    )
    job.state.compact()
    out_of_order_archive = make_archive(
        "2019-03-02", make_report(event_code="190", root_code="13"), archive_id=8
    )
    (month_row,) = deliver(job, "feed_archives", [out_of_order_archive]).collect()
    assert (
        month_row.conflict_events,
        month_row.total_mentions,
        month_row.feed_total,
    ) == (2, 12, 13)
    assert (month_row.code_13, month_row.code_19) == (1, 1)

"""Tests that replaying a schedule matches executing its runs sequentially."""

from datetime import UTC, datetime, time, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_archive,
    collect_column,
    day,
    make_df,
    make_report,
    stored,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.plain_python import (
    decode_archives,
    compute_day_statuses,
    read_landing_times,
    read_ledger_days,
)
from tests.plain_state import NEW_INDEX_SQL, build_state_after_ingest
from tidegauge.dataset import create_state_from_history, read_table
from tidegauge.plans.schedule import DAILY_SCHEDULE, Schedule, replay_daily_schedule
from tidegauge.plans.updates import run_update
from tidegauge.settings import RunWindow
from tidegauge.sources.feeds import ArchiveFeed

LATEST_INDEX_COLUMNS = ("month", "conflict_events", "index_smooth", "category")
NULL_INDEX_VALUES = (None,) * len(LATEST_INDEX_COLUMNS)


def run_times(schedule):
    first_run = datetime.combine(schedule.first, schedule.at, UTC)
    return [
        first_run + timedelta(days)
        for days in range((schedule.last - schedule.first).days + 1)
    ]


def simulate_runs(data_dir, schedule):
    archives = decode_archives(data_dir)
    landing_times = read_landing_times(data_dir)
    ledger_days = read_ledger_days(data_dir)
    volumes = {}
    ingested_archives = []
    latest_index = None
    for run_time in run_times(schedule):
        landed_archives = [
            archive
            for archive in archives
            if landing_times[archive.archive_id] <= run_time
        ]
        statuses = compute_day_statuses(landed_archives, ledger_days, run_time.date())
        recorded_days = {file_date for file_date, *_, recorded in statuses if recorded}
        ok_volumes = {
            file_date: count
            for file_date, status, count, recorded in statuses
            if recorded and status == "ok"
        }
        ledger_days |= recorded_days
        volumes |= ok_volumes
        ingested_archives += [
            archive for archive in landed_archives if archive.file_date in ok_volumes
        ]
        kept_reports = 0
        if ok_volumes or latest_index is None:
            connection = build_state_after_ingest(data_dir, volumes, ingested_archives)
            index = connection.sql(
                f"SELECT {', '.join(LATEST_INDEX_COLUMNS)} FROM ({NEW_INDEX_SQL})"
            )
            latest_index = max(index.fetchall(), default=NULL_INDEX_VALUES)
            stored_dates = connection.sql("SELECT file_date FROM new_store").fetchall()
            kept_reports = sum(file_date in ok_volumes for (file_date,) in stored_dates)
        feed_rows = sum(ok_volumes.values())
        lost_rows = (
            sum(
                len(archive.rows)
                for archive in archives
                if archive.file_date in recorded_days
            )
            - feed_rows
        )
        stopped_at = min(
            (file_date for file_date, *_, recorded in statuses if not recorded),
            default=None,
        )
        yield run_time.date(), len(ok_volumes), len(recorded_days) - len(
            ok_volumes
        ), feed_rows, kept_reports, lost_rows, stopped_at, *latest_index


def test_replay_matches_python_reference_implementation(spark, any_data_dir):
    expected = simulate_runs(any_data_dir, DAILY_SCHEDULE)
    assert_same_rows(replay_daily_schedule(spark, any_data_dir).collect(), expected)


def make_landed_archive(file_date, landed_at_iso, *reports, **overrides):
    landed_at = datetime.fromisoformat(landed_at_iso).replace(tzinfo=UTC)
    return make_archive(file_date, *reports, landed_at=landed_at, **overrides)


def test_replay_matches_sequential_updates(spark, tmp_path):
    orphaned_event = stored("2019-02-01", action_geo="Paracel", root_code="14")
    unscored_event = stored("2019-01-30", action_geo="Natuna", goldstein=None)
    archives = [
        make_landed_archive(
            "2019-01-31",
            "2019-02-01 13:15",
            make_report("2019-01-30", action_geo="Natuna"),
        ),
        make_landed_archive(
            "2019-01-31", "2019-02-01 13:15:00.000001", make_report("2019-01-31")
        ),
        make_landed_archive("2019-01-31", "2019-02-02 08:00", content=None),
        make_landed_archive(
            "2019-02-01",
            "2019-02-03 08:00",
            make_report("2019-02-01"),
            make_report(root_code="04"),
        ),
        make_landed_archive(
            "2019-02-02",
            "2019-04-01 08:00",
            make_report("2019-02-02"),
            make_report("2019-02-02"),
        ),
        make_landed_archive(
            "2019-02-03", "2019-02-04 08:00", make_report("2019-02-03", goldstein="-2")
        ),
        make_landed_archive(
            "2019-02-03", "2019-02-06 08:00", make_report("2019-02-03", root_code="13")
        ),
        make_landed_archive("2019-02-04", "2019-02-05 08:00", content=b"no archive"),
        make_landed_archive("2019-02-05", "2019-02-06 08:00", content=None),
        make_landed_archive(
            "2019-02-05", "2019-02-06 09:00", make_report("2019-02-05")
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        feed_archives=archives,
        event_store=[stored("2019-01-30"), unscored_event, orphaned_event],
        day_ledger=[(1, day("2019-01-30"), 50, "ok")],
    )
    schedule = Schedule(day("2019-02-01"), day("2019-02-07"), start=day("2019-01-30"))
    replayed_runs = (
        replay_daily_schedule(spark, data_dir, schedule).orderBy("run_date").collect()
    )
    assert [run.lost_rows for run in replayed_runs] == [1, 0, 0, 0, 0, 2, 0]
    assert [run.kept_reports for run in replayed_runs] == [1, 0, 1, 0, 0, 2, 0]
    assert [run.missing_days for run in replayed_runs] == [0, 0, 0, 0, 0, 2, 0]

    state = create_state_from_history(spark, data_dir)
    for run_time, run in zip(run_times(schedule), replayed_runs, strict=True):
        landed_df = read_table(spark, data_dir, "feed_archives").filter(
            F.col("landed_at") <= run_time
        )
        progress = run_update(
            ArchiveFeed(landed_df), state, RunWindow(run_time.date(), schedule.start)
        )
        assert run.ok_days + run.missing_days == progress.days_recorded
        assert run.stopped_at == progress.stopped_at
        assert_same_rows(
            [run[-len(LATEST_INDEX_COLUMNS) :]],
            state.index.read().select(*LATEST_INDEX_COLUMNS).tail(1),
        )


def test_schedule_time_supports_utc_offset(spark):
    nine_utc = time(17, tzinfo=timezone(timedelta(hours=8)))
    schedule = Schedule(day("2024-01-04"), day("2024-01-05"), nine_utc)
    timestamps = ("2024-01-01 09:00Z", "2024-01-04 09:00Z", "2024-01-04 09:01Z")
    landing_times_df = make_df(
        spark, "at TIMESTAMP", [(datetime.fromisoformat(ts),) for ts in timestamps]
    )
    runs_df = landing_times_df.withColumn("run", schedule.first_run_since(F.col("at")))
    assert [run.day for run in collect_column(runs_df, "run")] == [4, 4, 5]


def test_schedule_rejects_end_before_start():
    with pytest.raises(ValueError):
        Schedule(day("2024-01-04"), day("2024-01-03"))

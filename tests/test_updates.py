"""Tests for the batch jobs and their persisted state: outputs and recovery after interruption."""

import csv
import itertools
from contextlib import contextmanager
from dataclasses import dataclass, field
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
from tests.compare import assert_same_rows
from tidegauge import FilterSettings, RunWindow, Settings
from tidegauge.dataset import create_state_from_history
from tidegauge.operators.index import build_index
from tidegauge.operators.ledger import (
    LEDGER_COLUMNS,
    LEDGER_SCHEMA,
    monthly_volume,
    find_pending_days,
)
from tidegauge.plans.ingest import (
    record_daily_volume,
    refresh_merged_store,
    preview_pending_days,
    upsert_events,
)
from tidegauge.plans.updates import (
    IncompleteHistory,
    Progress,
    ingest_pending,
    publish_index,
    run_refilter,
    run_update,
)
from tidegauge.sources.feeds import ArchiveFeed, Feed, LineFileFeed, ReportFeed
from tidegauge.sources.folders import VersionedFolder
from tidegauge.sources.published import read_index
from tidegauge.sources.state import StateFolder

WINDOW = RunWindow(run_date=day("2019-02-03"), start=day("2019-01-30"))

# One event is reported on three days so that it spans multiple saves.
REPORTS = [
    make_report("2019-01-30", goldstein="-4"),
    make_report("2019-01-31", sqldate="20190130", goldstein="-6"),
    make_report("2019-02-01", sqldate="20190130", goldstein="-10"),
    make_report("2019-02-02", a2_country="USA"),
    make_report("2019-02-02", a1_country="FRA", root_code="04"),
]
EXPECTED_MONTHS = [(1, -20 / 3, 12, 2), (1, -10.0, 4, 3)]


@dataclass
class SpyFeed:
    """Feed wrapper that records which days are requested."""

    feed: Feed
    opened: list = field(default_factory=list)

    def open(self, days, filters):
        self.opened.extend(days)
        return self.feed.open(days, filters)


@pytest.fixture
def feed(spark):
    return ReportFeed(make_df(spark, "feed_reports", REPORTS))


def collect_index_rows(state):
    metric_cols = ("conflict_events", "avg_goldstein", "total_mentions", "feed_total")
    return state.index.read().select(*metric_cols).collect()


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_csv_rows(folder):
    (path,) = Path(folder).glob("*.csv")
    return list(csv.DictReader(path.read_text().splitlines()))


def test_day_statuses(spark):
    archives = [
        make_archive("2019-01-02", make_report()),
        make_archive("2019-01-03"),
        make_archive("2019-01-04", make_report(), make_report()),
        make_archive("2019-01-04", content=b"broken"),
        make_archive("2019-01-05", content=b"broken"),
        make_archive("2019-01-08", make_report()),
        make_archive("2019-01-09", make_report()),
        make_archive("2019-01-09", content=None),
    ]
    ledger = make_df(spark, LEDGER_SCHEMA, [(day("2019-01-02"), 0, "missing")])
    window = RunWindow(day("2019-01-10"))
    days = preview_pending_days(
        make_df(spark, "feed_archives", archives), ledger, window
    )
    assert [(row.file_date.day, *row[1:]) for row in sorted(days.collect())] == [
        (1, "missing", 0, True),
        (3, "ok", 0, True),
        (4, "ok", 2, True),
        (5, "missing", 0, True),
        (6, "missing", 0, True),
        (7, "not_published", 0, False),
        (8, "ok", 1, False),
        (9, "not_published", 0, False),
    ]


def test_no_pending_days_when_window_ends_before_start(state):
    assert find_pending_days(state.ledger(), RunWindow(day("2018-06-01"))).isEmpty()


def test_first_run_writes_sorted_csv_files_with_headers(feed, state):
    window = RunWindow(run_date=day("2019-02-05"), start=day("2019-01-29"))
    assert run_update(feed, state, window) == Progress(7, 5, day("2019-02-03"))
    ledger = read_csv_rows(f"{state.path}/saves/00000001/ledger")
    assert [tuple(entry[name] for name in LEDGER_COLUMNS) for entry in ledger] == [
        ("2019-01-29", "0", "missing"),
        ("2019-01-30", "1", "ok"),
        ("2019-01-31", "1", "ok"),
        ("2019-02-01", "1", "ok"),
        ("2019-02-02", "2", "ok"),
    ]
    months = [row["month"] for row in read_csv_rows(state.index.versions.current())]
    assert months == ["2019-01-01", "2019-02-01"]


def test_saved_days_are_not_reprocessed(spark, feed, state):
    spy_feed = SpyFeed(feed)
    assert (
        ingest_pending(
            spy_feed, state, WINDOW, days_per_save=2, max_saves=1
        ).days_recorded
        == 2
    )
    for pending in (2, 0):
        resumed = StateFolder(spark, state.path)
        assert (
            run_update(spy_feed, resumed, WINDOW, days_per_save=2).days_pending
            == pending
        )
        assert_same_rows(collect_index_rows(resumed), EXPECTED_MONTHS)
    assert spy_feed.opened == sorted({row["file_date"] for row in REPORTS})


@pytest.mark.parametrize("commits_before_stop", [0, 1, 2])
def test_run_recovers_from_interrupt_before_any_commit(
    feed, state, monkeypatch, commits_before_stop
):
    commit_counter = itertools.count()
    original_mark = VersionedFolder.mark

    def mark_or_interrupt(*args):
        if next(commit_counter) == commits_before_stop:
            raise KeyboardInterrupt
        original_mark(*args)

    monkeypatch.setattr(VersionedFolder, "mark", mark_or_interrupt)
    with pytest.raises(KeyboardInterrupt):
        run_update(feed, state, WINDOW, days_per_save=2)
    assert state.store().count() == state.ledger().count() == 2 * commits_before_stop
    run_update(feed, state, WINDOW, days_per_save=2)
    assert_same_rows(collect_index_rows(state), EXPECTED_MONTHS)


def test_failed_transfer_is_retried_on_next_run(spark, state):
    archives = [make_archive(row["file_date"], row) for row in REPORTS]
    failed = make_df(
        spark, "feed_archives", [*archives, make_archive("2019-01-31", content=None)]
    )
    assert run_update(ArchiveFeed(failed), state, WINDOW) == Progress(
        4, 1, day("2019-01-31")
    )
    assert state.store().count() == 1
    run_update(ArchiveFeed(make_df(spark, "feed_archives", archives)), state, WINDOW)
    assert_same_rows(collect_index_rows(state), EXPECTED_MONTHS)


def test_extracted_files_produce_same_index(spark, state, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for file_date, rows in itertools.groupby(REPORTS, key=lambda row: row["file_date"]):
        (landing / f"{file_date:%Y%m%d}.export.CSV").write_text(
            "\r\n\n".join(map(line, rows))
        )
    run_update(LineFileFeed(spark, str(landing)), state, WINDOW)
    assert_same_rows(collect_index_rows(state), EXPECTED_MONTHS)


def test_reports_from_archives_are_ordered_by_archive_then_line(spark, state):
    def make_row(root_code):
        return make_report("2019-01-30", event_code="1", root_code=root_code)

    archives = [
        make_archive("2019-01-30", make_row("19"), archive_id=2**62),
        make_archive(
            "2019-01-30",
            make_row("04"),
            make_row("14"),
            make_row("13"),
            archive_id=2**61,
        ),
    ]
    run_update(ArchiveFeed(make_df(spark, "feed_archives", archives)), state, WINDOW)
    assert collect_column(state.index.read(), "weighted_events") == [1.2]


def test_orphan_rows_are_replaced_only_for_ingested_days(spark, feed, tmp_path):
    orphan_rows = [
        stored("2019-01-29", source_url="stays"),
        stored("2019-01-30", source_url="goes"),
    ]
    state = create_state_from_history(
        spark, write_tables(tmp_path, event_store=orphan_rows)
    )
    before = get_file_mtimes(tmp_path)
    state.compact()
    run_update(feed, state, RunWindow(WINDOW.run_date))
    assert set(collect_column(state.store(), "source_url")) == {
        "stays",
        "https://example.org/a",
    }
    assert get_file_mtimes(tmp_path) == before


def test_data_dir_without_history_creates_empty_state(spark, feed, tmp_path):
    state = create_state_from_history(spark, str(tmp_path))
    run_update(feed, state, WINDOW)
    assert_same_rows(collect_index_rows(state), EXPECTED_MONTHS)
    with pytest.raises(FileNotFoundError):
        create_state_from_history(spark, str(tmp_path / "mistyped"))


def test_refilter_fully_replaces_previous_state(feed, state):
    run_update(feed, state, WINDOW, days_per_save=2)
    run_refilter(
        feed, state, WINDOW, Settings(filters=FilterSettings(counterparts=("USA",)))
    )
    assert collect_column(state.store(), "a2_country") == ["USA"]
    assert_same_rows(collect_index_rows(state), EXPECTED_MONTHS[1:])
    run_refilter(feed, state, WINDOW, Settings(filters=FilterSettings(keywords=())))
    assert (
        state.store().count(),
        state.ledger().count(),
        collect_index_rows(state),
    ) == (0, 4, [])


@pytest.mark.parametrize(
    "mishap", ["failed transfer", "absent archive", "narrower window"]
)
def test_refilter_raises_on_incomplete_history(spark, feed, state, mishap):
    run_update(feed, state, WINDOW)
    before = get_file_mtimes(state.path)
    archives = [make_archive(row["file_date"], row) for row in REPORTS]
    landed, window = {
        "failed transfer": (
            [*archives, make_archive("2019-01-31", content=None)],
            WINDOW,
        ),
        "absent archive": (archives[1:], WINDOW),
        "narrower window": (
            archives,
            RunWindow(WINDOW.run_date, start=day("2019-02-01")),
        ),
    }[mishap]
    with pytest.raises(IncompleteHistory, match="could not be read again"):
        run_refilter(
            ArchiveFeed(make_df(spark, "feed_archives", landed)),
            state,
            window,
            Settings(),
        )
    assert get_file_mtimes(state.path) == before


@contextmanager
def unreadable(state, month):
    """Temporarily corrupt a month partition's Parquet files so that any job reading them fails."""
    files = Path(state.path).rglob(f"event_month={month}/*.parquet")
    contents = {path: path.read_bytes() for path in files}
    assert contents
    for path in contents:
        path.write_bytes(b"made-up damage")
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def test_run_reads_only_affected_month_partitions(spark, tmp_path, monkeypatch):
    existing_rows = [
        stored("2019-01-05"),
        stored("2019-02-05", sqldate="201902"),
        stored("2019-03-05"),
    ]
    orphan_row = stored("2019-04-02", sqldate="20190220")
    ledger = [(1, row["file_date"], 10, "ok") for row in existing_rows]
    history = write_tables(
        tmp_path, event_store=[*existing_rows, orphan_row], day_ledger=ledger
    )
    state = create_state_from_history(spark, history)
    state.compact()
    new_reports = [
        make_report("2019-04-01", sqldate="20190305", goldstein="-2"),
        make_report("2019-04-02"),
    ]
    feed = ReportFeed(make_df(spark, "feed_reports", new_reports))

    def update(run_date):
        run_update(feed, state, RunWindow(day(run_date), start=day("2019-04-01")))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    publish_index(state)
    assert collect_column(state.index.read(), "conflict_events") == [1, 1, 1]
    with unreadable(state, "201901"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(StateFolder, "totals", raise_interrupt)
            update("2019-04-02")
        update("2019-04-03")
    assert collect_column(state.index.read(), "avg_goldstein") == [-10, None, -6, -10]
    rebuilt = build_index(state.events(), monthly_volume(state.ledger()))
    assert_same_rows(state.index.read().collect(), rebuilt.collect())


def test_upsert_rewrites_only_affected_month_partitions(spark, state):
    upsert_events(make_df(spark, "feed_reports", REPORTS[:2]), state)
    with unreadable(state, "201901"):
        upsert_events(make_df(spark, "feed_reports", REPORTS[3:]), state)
    assert collect_column(refresh_merged_store(state), "change_type") == [
        "unchanged",
        "inserted",
    ]


def test_extra_root_code_adds_column_and_external_index_columns_can_be_mapped(
    spark, state, tmp_path
):
    feed = ReportFeed(
        make_df(spark, "feed_reports", [make_report("2019-01-30", root_code="20")])
    )
    run_update(
        feed, state, WINDOW, Settings(filters=FilterSettings(root_codes=("19", "20")))
    )
    index = state.index.read()
    assert index.select("code_13", "code_20").collect() == [(0, 1)]
    index.withColumnRenamed("month", "period").write.csv(
        str(tmp_path / "other"), header=True
    )
    assert (
        read_index(spark, str(tmp_path / "other"), {"period": "month"}).head()
        == index.head()
    )


def test_compaction_preserves_results_and_existing_files(feed, state):
    run_update(feed, state, WINDOW, days_per_save=2)
    before = get_file_mtimes(state.path)
    state.compact()
    publish_index(state)
    assert state.saves() == [3]
    assert_same_rows(collect_index_rows(state), EXPECTED_MONTHS)
    assert before.items() <= get_file_mtimes(state.path).items()
    superseded = [path.removeprefix(state.path) for path in state.superseded_paths()]
    old_saves = ["/saves/00000001", "/saves/00000002"]
    assert superseded == [*old_saves, "/totals/00000001", "/index/00000001"]


def test_repeated_upsert_is_a_no_op(spark, state):
    first = upsert_events(make_df(spark, "feed_reports", REPORTS[:2]), state)
    assert collect_column(first, "change_type") == ["inserted"]
    all_reports = make_df(spark, "feed_reports", REPORTS)
    merged = upsert_events(all_reports, state)
    assert collect_column(merged, "change_type") == ["updated", "inserted"]
    assert collect_column(merged, "goldstein") == pytest.approx([-20 / 3, -10])
    before = get_file_mtimes(state.path)
    assert_same_rows(upsert_events(all_reports, state).collect(), merged.collect())
    assert get_file_mtimes(state.path) == before


def test_missing_day_is_not_retried(spark, tmp_path):
    window = RunWindow(
        day("2019-03-01"), start=day("2019-01-30"), end=day("2019-01-31")
    )
    first = record_daily_volume(
        make_df(spark, "feed_reports", REPORTS[:1]), str(tmp_path), window
    )
    assert [row[1:] for row in sorted(first.collect())] == [
        (1, "ok", True),
        (0, "missing", True),
    ]
    second = record_daily_volume(
        make_df(spark, "feed_reports", REPORTS), str(tmp_path), window
    )
    assert [row[1:] for row in sorted(second.collect())] == [
        (1, "ok", False),
        (0, "missing", False),
    ]

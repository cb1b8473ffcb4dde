"""Test archive queries against a reference that decodes in plain Python and transforms in SQL."""

from collections import Counter

import numpy as np
from pytest import approx

from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.plain_python import decode_archives, read_ledger_days, pending_statuses
from tests.plain_state import (
    NEW_INDEX_SQL,
    build_state_after_daily_run,
    build_state_after_ingest,
)
from tidegauge.definitions import load_sql_definition
from tidegauge.plans.ingest import (
    archive_receipts,
    classify_pending_days,
    scan_archives,
)
from tidegauge.plans.updates import DAILY_RUN, incremental_update, update_run_summary
from tidegauge.streaming.index import stream_index_update


def test_scan_archives(spark, any_data_dir):
    expected = [
        row for archive in decode_archives(any_data_dir) for row in archive.rows
    ]
    assert_same_rows(scan_archives(spark, any_data_dir).collect(), expected)


def test_archive_receipts(spark, any_data_dir):
    expected = [
        (*archive[:3], len(archive.rows)) for archive in decode_archives(any_data_dir)
    ]
    assert_same_rows(archive_receipts(spark, any_data_dir).collect(), expected)


def test_classify_pending_days(spark, any_data_dir):
    expected = pending_statuses(any_data_dir, DAILY_RUN.run_date)
    assert_same_rows(classify_pending_days(spark, any_data_dir).collect(), expected)


def test_incremental_update(spark, any_data_dir):
    _, connection = build_state_after_daily_run(any_data_dir)
    assert_matches_sql(
        incremental_update(spark, any_data_dir), connection, NEW_INDEX_SQL
    )


def test_update_run_summary(spark, any_data_dir):
    statuses, connection = build_state_after_daily_run(any_data_dir)
    months = connection.sql(
        f"SELECT month, index_smooth, category, index_value FROM ({NEW_INDEX_SQL}) ORDER BY month"
    ).fetchall()
    non_null_values = [
        (value, month) for month, _, _, value in months if value is not None
    ]
    ledger_day_count = len(read_ledger_days(any_data_dir))

    summary = update_run_summary(spark, any_data_dir).first()
    assert summary[:6] == (
        ledger_day_count,
        len(statuses),
        min((day for day, *_, recorded in statuses if not recorded), default=None),
        ledger_day_count + sum(recorded for *_, recorded in statuses),
        len(
            connection.sql(
                load_sql_definition("merged_events", event_store="new_store")
            )
        ),
        len(months),
    )
    assert_same_rows([summary[6:9]], [months[-1][:3] if months else (None,) * 3])
    assert_same_rows(
        [summary[9:11]],
        [max(non_null_values, key=lambda pair: pair[0], default=(None,) * 2)],
    )
    quantiles = (
        np.quantile([value for value, _ in non_null_values], [0.25, 0.75, 0.9])
        if non_null_values
        else [None] * 3
    )
    assert list(summary[11:]) == approx(list(quantiles))


def test_stream_index_update(spark, any_data_dir):
    volumes_by_day = Counter()
    ledger_days = read_ledger_days(any_data_dir)
    for archive in decode_archives(any_data_dir):
        if archive.outcome == "read" and archive.file_date not in ledger_days:
            volumes_by_day[archive.file_date] += len(archive.rows)
    connection = build_state_after_ingest(any_data_dir, volumes_by_day)
    assert_matches_sql(
        stream_index_update(spark, any_data_dir), connection, NEW_INDEX_SQL
    )

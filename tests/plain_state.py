"""Expected event store and ledger after archive ingestion, built in plain Python and DuckDB."""

import pyarrow as pa

from tests.builders import POSITIONS
from tests.compare import connect
from tests.plain_python import decode_archives, pending_statuses
from tidegauge.definitions import load_sql_definition
from tidegauge.plans.updates import DAILY_RUN

NEW_STATE_TABLES = {"event_store": "new_store", "day_ledger": "new_ledger"}
NEW_INDEX_SQL = load_sql_definition("rebuild_index", **NEW_STATE_TABLES)
ROW_KEY_FIELDS = [("row_seq", pa.int64()), ("file_date", pa.date32())]


def to_arrow_table(fields, rows):
    schema = pa.schema(fields)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def build_state_after_ingest(data_dir, volumes_by_day, archives=None):
    """Return a DuckDB connection with `new_store` and `new_ledger` after ingesting the given days."""
    archives = decode_archives(data_dir) if archives is None else archives
    archive_rows = sorted(row for archive in archives for row in archive.rows)
    ingested_rows = [
        (row_seq, *row[2:])
        for row_seq, row in enumerate(archive_rows)
        if row[2] in volumes_by_day
    ]
    connection = connect(data_dir)
    text_fields = [(name, pa.string()) for name in POSITIONS]
    connection.register(
        "unpacked", to_arrow_table(ROW_KEY_FIELDS + text_fields, ingested_rows)
    )
    ledger_entries = [
        (0, file_date, volume) for file_date, volume in volumes_by_day.items()
    ]
    connection.register(
        "read_days",
        to_arrow_table([*ROW_KEY_FIELDS, ("volume", pa.int64())], ledger_entries),
    )
    connection.execute(f"""
        CREATE TABLE new_ledger AS FROM day_ledger UNION ALL SELECT *, 'ok' FROM read_days;
        CREATE TABLE new_store AS FROM event_store ANTI JOIN read_days USING (file_date)
            UNION ALL FROM ({load_sql_definition("kept_reports", feed_reports="unpacked")})
    """)
    return connection


def build_state_after_daily_run(data_dir):
    statuses = pending_statuses(data_dir, DAILY_RUN.run_date)
    volumes_by_day = {
        day: volume
        for day, status, volume, recorded in statuses
        if recorded and status == "ok"
    }
    return statuses, build_state_after_ingest(data_dir, volumes_by_day)

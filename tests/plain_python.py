"""Plain Python reference implementation of archive handling, for queries SQL can't express."""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.builders import POSITIONS
from tidegauge.dataset import table_path
from tidegauge.sources.lines import NULL_TOKENS


class DecodedArchive(NamedTuple):
    archive_id: int
    file_date: date
    outcome: str
    rows: list[tuple]


def _fields(line: str) -> list[str | None]:
    cells = next(csv.reader([line], delimiter="\t")) + [""] * 58
    return [
        None if cells[index] in NULL_TOKENS else cells[index]
        for index in POSITIONS.values()
    ]


def _decode_archive(
    archive_id: int, file_date: date, content: bytes | None
) -> DecodedArchive:
    if content is None:
        return DecodedArchive(archive_id, file_date, "failed", [])
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content))
        text = zip_file.read(zip_file.namelist()[0]).decode()
    except (zipfile.BadZipFile, zlib.error, IndexError, UnicodeDecodeError):
        return DecodedArchive(archive_id, file_date, "unreadable", [])
    lines = enumerate((line.removesuffix("\r") for line in text.split("\n")), 1)
    rows = [
        (archive_id, line_no, file_date, *_fields(line))
        for line_no, line in lines
        if line.strip(" ")
    ]
    return DecodedArchive(archive_id, file_date, "read", rows)


def decode_archives(data_dir: str) -> list[DecodedArchive]:
    return [
        _decode_archive(
            row["archive_id"], date.fromisoformat(row["file_name"][:8]), row["content"]
        )
        for row in pq.read_table(table_path(data_dir, "feed_archives")).to_pylist()
        if re.fullmatch(r"\d{8}\.export\.CSV\.zip", row["file_name"])
    ]


def read_ledger_days(data_dir: str) -> set[date]:
    return set(
        pq.read_table(table_path(data_dir, "day_ledger"))["file_date"].to_pylist()
    )


def read_landing_times(data_dir: str) -> dict[int, datetime]:
    rows = pq.read_table(table_path(data_dir, "feed_archives")).to_pylist()
    return {row["archive_id"]: row["landed_at"].replace(tzinfo=UTC) for row in rows}


def pending_statuses(
    data_dir: str, run_date: date
) -> list[tuple[date, str, int, bool]]:
    return compute_day_statuses(
        decode_archives(data_dir), read_ledger_days(data_dir), run_date
    )


def compute_day_statuses(
    archives: list[DecodedArchive], ledger_days: set[date], run_date: date
) -> list[tuple[date, str, int, bool]]:
    """Return (day, status, volume, recorded) for each day missing from the ledger."""
    archives_by_day = defaultdict(list)
    for archive in archives:
        archives_by_day[archive.file_date].append(archive)
    start_date = date(2019, 1, 1)
    calendar = {
        start_date + timedelta(offset) for offset in range((run_date - start_date).days)
    }
    statuses, should_record = [], True
    for file_date in sorted(calendar - ledger_days):
        outcomes = {archive.outcome for archive in archives_by_day[file_date]}
        if "failed" in outcomes or (not outcomes and (run_date - file_date).days <= 3):
            status, should_record = "not_published", False
        else:
            status = "ok" if "read" in outcomes else "missing"
        row_count = sum(
            len(archive.rows)
            for archive in archives_by_day[file_date]
            if status == "ok"
        )
        statuses.append((file_date, status, row_count, should_record))
    return statuses

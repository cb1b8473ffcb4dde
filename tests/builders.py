"""Builders for small test inputs. All reports, outlets and archives are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegauge.dataset import table_path
from tidegauge.operators.events import score_events
from tidegauge.schemas import INPUT_TABLES

# Column index of each report field in a feed line.
POSITIONS = {
    "sqldate": 1,
    "a1_country": 7,
    "a2_country": 17,
    "event_code": 26,
    "root_code": 28,
    "goldstein": 30,
    "num_mentions": 31,
    "action_geo": 50,
    "action_lat": 53,
    "action_long": 54,
    "source_url": 57,
}


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def make_report(report_date: str | date = "2019-03-02", **overrides: object) -> dict:
    """Build a raw report that passes all four filters, with `report_date` as event and file date."""
    file_date = day(str(report_date))
    return {
        "file_date": file_date,
        "sqldate": f"{file_date:%Y%m%d}",
        "a1_country": "CHN",
        "a2_country": "PHL",
        "event_code": f"{overrides.get('root_code', '19')}0",
        "root_code": "19",
        "goldstein": "-10.0",
        "num_mentions": "4",
        "action_geo": "Spratly Islands",
        "action_lat": "10.0",
        "action_long": "114.0",
        "source_url": "https://example.org/a",
    } | overrides


def stored(report_date: str | date = "2019-03-02", **overrides: object) -> dict:
    """Build a report like `make_report`, but with numeric measures as in the event store."""
    return make_report(
        report_date, **({"goldstein": -10.0, "num_mentions": 4} | overrides)
    )


def line(fields: Mapping[str, object]) -> str:
    """Serialise a report as a tab-separated feed line."""
    cells = [""] * 58
    for name, position in POSITIONS.items():
        cells[position] = fields[name] or ""
    return "\t".join(cells)


def make_zip_bytes(
    *members: str | bytes, compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for index, member in enumerate(members):
            zip_file.writestr(f"{len(members) - index}.CSV", member)
    return buffer.getvalue()


def make_archive(
    archive_date: str | date, *reports: Mapping[str, object], **overrides: object
) -> dict:
    """Build a row for a valid daily archive containing the given reports."""
    return {
        "file_name": f"{day(str(archive_date)):%Y%m%d}.export.CSV.zip",
        "landed_at": datetime(2024, 1, 1, tzinfo=UTC),
        "content": make_zip_bytes("".join(f"{line(fields)}\n" for fields in reports)),
    } | overrides


def _to_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Convert rows to an Arrow table. For mappings, the first column defaults to the row number."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            dict(zip(arrow_schema.names, row))
            if isinstance(row, tuple)
            else {arrow_schema.names[0]: row_number} | row
        )
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        _to_arrow_table(INPUT_TABLES.get(schema, schema), rows)
    )


def events(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return score_events(make_df(spark, "event_store", rows))


def write_tables(folder: object, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by `order_by` or, by default, the first column."""
    return [row[column] for row in df.orderBy(*(order_by or df.columns[:1])).collect()]

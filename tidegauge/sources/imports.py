"""Import event stores and ledgers written by another tool, to avoid re-ingesting their history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.operators.events import parse_measures
from tidegauge.operators.ledger import LEDGER_COLUMNS, deduplicate_entries
from tidegauge.schemas import REPORT_FIELDS


def read_external_store(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the eleven report fields and `file_date` from Parquet, casting them to the store schema.

    `column_mapping` maps source column names to this project's names. If there is no `row_seq`
    column, one is generated in storage order.
    """
    raw_df = spark.read.parquet(path).withColumnsRenamed(dict(column_mapping or {}))
    row_seq = (
        F.col("row_seq")
        if "row_seq" in raw_df.columns
        else F.monotonically_increasing_id()
    )
    return parse_measures(
        raw_df.select(
            row_seq.cast("bigint").alias("row_seq"),
            F.col("file_date").cast("date"),
            *(F.col(name).cast("string") for name in REPORT_FIELDS),
        )
    )


def read_external_ledger(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV of dates, volumes and statuses, keeping the first entry for each date.

    `column_mapping` maps header names to this project's names. If it is omitted and the header
    isn't recognised, the first three columns are read by position.
    """
    raw_df = spark.read.csv(path, header=True).withColumnsRenamed(
        dict(column_mapping or {})
    )
    missing = set(LEDGER_COLUMNS) - set(raw_df.columns)
    if missing and column_mapping:
        raise ValueError(f"the ledger at {path} lacks the columns {sorted(missing)}")
    day, volume, status = (
        raw_df[key] for key in (range(3) if missing else LEDGER_COLUMNS)
    )
    entries = raw_df.select(
        F.monotonically_increasing_id().alias("entry_seq"),
        day.cast("date").alias("file_date"),
        volume.cast("double").cast("bigint").alias("total_events"),
        status.alias("status"),
    )
    return deduplicate_entries(entries)

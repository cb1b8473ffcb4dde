"""Strict validation of raw lines, to surface malformed records that the lenient scan tolerates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, create_job_folder, read_table
from tidegauge.functions.parsing import parse_day, parse_number
from tidegauge.schemas import FEED_FIELD_COUNT
from tidegauge.sources.lines import (
    PARSED_LINE_COLUMNS,
    is_blank,
    line_file_day,
    with_report_fields,
)


class ValidatedLines(NamedTuple):
    clean: DataFrame
    quarantined: DataFrame


def _validation_error() -> Column:
    """Return the first validation error for a parsed line, or null if it is valid."""

    def is_invalid_number(name: str) -> Column:
        return F.isnotnull(name) & parse_number(F.col(name)).isNull()

    return (
        F.when(F.isnull("file_date"), "bad_file_name")
        .when(is_blank(F.col("line")), "blank")
        .when(F.col("field_count") < FEED_FIELD_COUNT, "too_few_fields")
        .when(F.col("field_count") > FEED_FIELD_COUNT, "too_many_fields")
        .when(parse_day(F.col("sqldate")).isNull(), "bad_date")
        .when(is_invalid_number("goldstein"), "bad_score")
        .when(is_invalid_number("num_mentions"), "bad_mentions")
    )


def validate_and_quarantine_lines(lines: DataFrame, path: str) -> ValidatedLines:
    """Deduplicate lines and write each to the `clean` or `quarantined` partition of `path`.

    Valid lines are stored parsed. Invalid lines also keep their raw text, file name and a `reason`.
    Both partitions are written in one pass, so every line lands in exactly one. Deduplication runs
    after parsing, so the raw text of valid lines is never shuffled.
    """
    parsed = with_report_fields(lines).withColumn("file_date", line_file_day())
    is_invalid = F.isnotnull("reason")
    validated = parsed.withColumn("reason", _validation_error()).select(
        *PARSED_LINE_COLUMNS,
        "reason",
        *(
            F.when(is_invalid, F.col(name)).alias(name)
            for name in ("file_name", "line")
        ),
        F.when(is_invalid, "quarantined").otherwise("clean").alias("verdict"),
    )
    validated.distinct().write.partitionBy("verdict").parquet(path)
    written = lines.sparkSession.read.schema(validated.schema).parquet(path)
    clean = written.filter("verdict = 'clean'")
    quarantined = written.filter("verdict = 'quarantined'")
    return ValidatedLines(
        clean.select(*PARSED_LINE_COLUMNS),
        quarantined.select("line_id", "file_name", "reason", "line"),
    )


def quarantine_feed_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Quarantine lines that the lenient scan would drop, pad or misparse, with a reason for each."""
    lines = read_table(spark, data_dir, "feed_lines")
    return validate_and_quarantine_lines(
        lines, f"{create_job_folder(spark, data_dir, 'quarantine')}/lines"
    ).quarantined

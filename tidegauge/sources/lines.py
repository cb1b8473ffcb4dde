"""Read and parse headerless, tab-separated feed lines.

Every non-blank line counts towards its day's volume, so parsing is permissive: short lines are
padded with nulls and extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.frames import with_pushdown_barrier
from tidegauge.functions.dates import is_in_days
from tidegauge.functions.parsing import parse_file_day
from tidegauge.schemas import FEED_LINE_SCHEMA, REPORT_FIELDS, TEXT_REPORT_SCHEMA

FILE_SUFFIX = ".export.CSV"
PARSED_LINE_COLUMNS = ("line_id", "file_date", *REPORT_FIELDS)
PARSED_LINE_SCHEMA = f"line_id BIGINT, file_date DATE, {TEXT_REPORT_SCHEMA}"

# Strings that data tools and spreadsheets write for missing values. These are parsed as null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FIELD_AND_TAB = '("(?:[^"]++|"")*+"|[^\t]*+)\t'


def is_blank(line: Column) -> Column:
    return F.ltrim(line).isin("", "\r")


def line_file_name(day: date) -> str:
    return f"{day:%Y%m%d}{FILE_SUFFIX}"


def line_file_day() -> Column:
    return parse_file_day(F.col("file_name"), FILE_SUFFIX)


def _unquote_field(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _split_fields(line: Column) -> Column:
    """Split a line into fields. Most lines have no quotes and use a plain split on tabs."""
    stripped = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    raw_fields = F.regexp_extract_all(
        F.concat(stripped, F.lit("\t")), F.lit(_FIELD_AND_TAB), 1
    )
    unquoted = F.transform(raw_fields, _unquote_field)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(stripped, "\t"))


def _extract_report_field(name: str) -> Column:
    field = f"get(fields, {FEED_LINE_SCHEMA.names.index(name)})"
    null_literals = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return F.expr(f"if({field} IN ({null_literals}), NULL, {field})")


def with_report_fields(lines: DataFrame) -> DataFrame:
    """Parse `line` and add the eleven report fields as string columns, plus `field_count`."""
    split_lines = with_pushdown_barrier(lines, fields=_split_fields(F.col("line")))
    fields = {name: _extract_report_field(name) for name in REPORT_FIELDS}
    return split_lines.withColumns(fields | {"field_count": F.size("fields")}).drop(
        "fields"
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Add `file_date`, and drop blank lines and lines from files with invalid names."""
    with_date = with_pushdown_barrier(lines, file_date=line_file_day())
    return with_date.filter(F.isnotnull("file_date") & ~is_blank(F.col("line")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse (`line_id`, `file_name`, `line`) rows into string-typed reports, batch or streaming.

    Lines are not deduplicated, so a line delivered twice produces two rows.
    """
    return with_report_fields(filter_valid_lines(lines)).select(*PARSED_LINE_COLUMNS)


def read_line_files(
    spark: SparkSession, folder: str, days: Iterable[date]
) -> DataFrame:
    """Read the uncompressed daily files for `days` from a folder, with the `feed_lines` schema.

    Other files aren't opened. `line_id` is unique and increases with a line's position in its file.
    """
    lines = spark.read.text(folder, lineSep="\n").selectExpr(
        "_metadata.file_name", "_metadata.file_block_start", "value AS line"
    )
    # A split has fewer lines than bytes, so offset + row index can't collide with the next split.
    row_in_task = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    day_prefix = F.shiftleft(F.unix_date(line_file_day()).cast("bigint"), 44)
    line_id = day_prefix + F.col("file_block_start") + row_in_task
    selected_lines = lines.filter(is_in_days("file_name", days, line_file_name))
    return selected_lines.select(line_id.alias("line_id"), "file_name", "line")

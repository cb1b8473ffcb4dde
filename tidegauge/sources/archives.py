"""Read daily ZIP archives of feed lines.

Spark has no ZIP reader, so each archive is decompressed in Python inside the scan tasks. Field
splitting and filtering run on the JVM side of the same stage.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.parsing import parse_file_day
from tidegauge.operators.ledger import FAILED, READ, UNREADABLE
from tidegauge.runtime import register_pickle_by_value
from tidegauge.sources.lines import FILE_SUFFIX, is_blank, with_report_fields

register_pickle_by_value(__name__)

ARCHIVE_SUFFIX = f"{FILE_SUFFIX}.zip"

# Text is processed in line-aligned blocks. To bound memory, a task buffers at most HELD_BLOCKS.
BLOCK_BYTES = 4 << 20
HELD_BLOCKS = 32

_BLOCK_SCHEMA = "archive_id BIGINT, file_date DATE, outcome STRING, first_line BIGINT, lines ARRAY<STRING>"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_FILE_OPTIONS = {"pathGlobFilter": f"*{ARCHIVE_SUFFIX}", "recursiveFileLookup": True}


def archive_name(day: date) -> str:
    return f"{day:%Y%m%d}{ARCHIVE_SUFFIX}"


def archive_day() -> Column:
    return parse_file_day(F.col("file_name"), ARCHIVE_SUFFIX)


def read_archive_files(spark: SparkSession, landing: str) -> DataFrame:
    """Read the ZIP files under `landing` recursively, with the `feed_archives` schema."""
    return _to_archive_schema(
        spark.read.load(landing, "binaryFile", _BINARY_FILE_SCHEMA, **_FILE_OPTIONS)
    )


def stream_archive_files(
    spark: SparkSession, landing: str, files_per_batch: int
) -> DataFrame:
    """Stream the ZIP files under `landing`, reading each file once as it arrives."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _to_archive_schema(
        reader.load(landing, "binaryFile", _BINARY_FILE_SCHEMA, **_FILE_OPTIONS)
    )


def _to_archive_schema(files: DataFrame) -> DataFrame:
    # Filters on `_metadata.file_name` prune files without opening them.
    return files.select(
        F.xxhash64("path").alias("archive_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        "content",
    )


def _iter_text_blocks(content: bytes) -> Iterator[bytes]:
    """Raises an error on reaching any damage, a wrong checksum or text that isn't UTF-8."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        with archive.open(archive.infolist()[0]) as member:
            while block := member.read(BLOCK_BYTES) + member.readline():
                pa.array([block]).cast(pa.string())
                yield block.removesuffix(b"\n")


def decompress_archive(content: bytes | None) -> tuple[str, Iterable[bytes]]:
    """Return an archive's read outcome and the text of its first member in line-aligned blocks.

    The whole member is validated before any text is returned, because a corrupt archive must
    produce no rows. A member that is too large to buffer is decompressed a second time.
    """
    if content is None:
        return FAILED, ()
    blocks = _iter_text_blocks(content)
    try:
        buffered_blocks = list(islice(blocks, HELD_BLOCKS))
        overflow_count = sum(1 for _ in blocks)
    except MemoryError:
        # Running out of memory doesn't imply corruption, so fail the task and let Spark retry it.
        raise
    except Exception:
        return UNREADABLE, ()
    return READ, _iter_text_blocks(content) if overflow_count else buffered_blocks


def _iter_archive_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each archive, yield a status row with null text followed by one row per block."""
    for archive_id, file_date, content in zip(*batch.columns):
        outcome, blocks = decompress_archive(content.as_py())
        metadata = (archive_id.as_py(), file_date.as_py(), outcome)
        yield *metadata, None, None
        first_line = 1
        for text in blocks:
            yield *metadata, first_line, text
            first_line += text.count(b"\n") + 1


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    archive_ids, file_dates, outcomes, first_lines, texts = zip(*rows)
    return pa.record_batch(
        {
            "archive_id": pa.array(archive_ids, pa.int64()),
            "file_date": pa.array(file_dates, pa.date32()),
            "outcome": pa.array(outcomes, pa.string()),
            "first_line": pa.array(first_lines, pa.int64()),
            "lines": pc.split_pattern(pa.array(texts, pa.string()), "\n"),
        }
    )


def _decompress_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for row in _iter_archive_blocks(batch):
            rows.append(row)
            buffered_bytes += len(row[-1] or b"")
            if buffered_bytes >= BLOCK_BYTES:
                yield _to_record_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)


def extract_archive_lines(archives: DataFrame) -> DataFrame:
    """Decompress archives in one pass without a shuffle, skipping files with invalid names.

    The result has one row per non-blank `line`. Each archive also gets a status row with a null
    `line_no`, so that empty and corrupt archives still appear in the output.
    """
    with_date = archives.select(
        "archive_id", archive_day().alias("file_date"), "content"
    )
    blocks = with_date.filter("file_date IS NOT NULL").mapInArrow(
        _decompress_partition, _BLOCK_SCHEMA
    )
    lines = blocks.select("*", F.posexplode_outer("lines").alias("offset", "line"))
    return lines.filter(F.isnull("line") | ~is_blank(F.col("line"))).selectExpr(
        "archive_id", "first_line + offset AS line_no", "file_date", "outcome", "line"
    )


def unpack_archives(
    archives: DataFrame, only_containing: str | None = None
) -> DataFrame:
    """Run `extract_archive_lines` and split each line into its report fields.

    If `only_containing` is set, lines without that substring aren't split and get null fields.
    """
    lines = extract_archive_lines(archives)
    if only_containing:
        line = F.col("line")
        lines = lines.withColumn("line", F.when(line.contains(only_containing), line))
    return with_report_fields(lines).drop("line", "field_count")


def select_unpacked_reports(unpacked: DataFrame) -> DataFrame:
    """Return the string-typed reports of readable archives, keyed by `archive_id` and `line_no`."""
    return unpacked.filter("line_no IS NOT NULL").drop("outcome")


def summarise_archive_statuses(lines: DataFrame) -> DataFrame:
    """Return the outcome and row count of each archive.

    `lines` is the output of `extract_archive_lines` or `unpack_archives`.
    """
    by_archive = lines.groupBy("archive_id", "file_date", "outcome")
    return by_archive.agg(F.count("line_no").alias("feed_rows"))

"""Feed sources for the update job: parsed reports, raw lines or ZIP archives."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.frames import cached
from tidegauge.functions.dates import is_in_days
from tidegauge.operators.events import parse_measures
from tidegauge.operators.filters import (
    keep_reports,
    passes_filters_through,
    with_filter_progress,
)
from tidegauge.operators.ledger import UNREADABLE, build_feed_statuses
from tidegauge.schemas import REPORT_FIELDS
from tidegauge.settings import FilterSettings
from tidegauge.sources.archives import archive_name, unpack_archives
from tidegauge.sources.lines import (
    filter_valid_lines,
    line_file_name,
    parse_lines,
    read_line_files,
)


class FeedBatch(NamedTuple):
    """A batch of feed data: read statuses for the ledger and filtered reports for the store."""

    receipts: DataFrame
    kept_reports: DataFrame


FeedBatchContext = AbstractContextManager[FeedBatch]


class Feed(Protocol):
    def open(self, days: Sequence[date], filters: FilterSettings) -> FeedBatchContext:
        """Read only the given file dates."""


@dataclass(frozen=True)
class ReportFeed:
    """A feed backed by a table of string-typed reports. Daily counts scan only the date column."""

    reports: DataFrame

    def open(self, days: Sequence[date], filters: FilterSettings) -> FeedBatchContext:
        reports = self.reports.filter(is_in_days("file_date", days))
        filtered_reports = parse_measures(keep_reports(reports, filters))
        return nullcontext(FeedBatch(build_feed_statuses(reports), filtered_reports))


@dataclass(frozen=True)
class LineFeed:
    """A feed backed by a table of raw lines, which may contain duplicate deliveries."""

    lines: DataFrame

    def open(self, days: Sequence[date], filters: FilterSettings) -> FeedBatchContext:
        lines = self.lines.filter(is_in_days("file_name", days, line_file_name))
        line_keys = filter_valid_lines(lines).select("file_date", "line_id").distinct()
        return nullcontext(
            FeedBatch(
                build_feed_statuses(line_keys),
                _parse_and_filter_lines(lines, filters).distinct(),
            )
        )


@dataclass(frozen=True)
class LineFileFeed:
    """A feed backed by a folder of uncompressed daily files. Unlike ZIPs, these are splittable."""

    spark: SparkSession
    folder: str

    def open(self, days: Sequence[date], filters: FilterSettings) -> FeedBatchContext:
        lines = read_line_files(self.spark, self.folder, days)
        statuses = build_feed_statuses(filter_valid_lines(lines))
        return nullcontext(FeedBatch(statuses, _parse_and_filter_lines(lines, filters)))


def _parse_and_filter_lines(lines: DataFrame, filters: FilterSettings) -> DataFrame:
    """Parse lines into reports and apply the filters.

    Most lines don't mention the focal country, so they are dropped before field splitting.
    """
    reports = parse_lines(lines.filter(F.col("line").contains(filters.focal)))
    return parse_measures(keep_reports(reports, filters)).withColumnRenamed(
        "line_id", "row_seq"
    )


@dataclass(frozen=True)
class ArchiveFeed:
    """A feed backed by ZIP archives, from a table or from `read_archive_files`."""

    archives: DataFrame

    @contextmanager
    def open(
        self, days: Sequence[date], filters: FilterSettings
    ) -> Iterator[FeedBatch]:
        selected_archives = self.archives.filter(
            is_in_days("file_name", days, archive_name)
        )
        with open_archives(selected_archives, filters) as (statuses, filtered_reports):
            yield FeedBatch(statuses.unionByName(self._landed(days)), filtered_reports)

    def _landed(self, days: Sequence[date]) -> DataFrame:
        """Return a fallback `UNREADABLE` status for each day whose archive is in the file listing.

        Spark's scan skips zero-byte files, so a listed day counts as unreadable unless it is read.
        """
        file_names = {path.rpartition("/")[2] for path in self.archives.inputFiles()}
        listed_days = pa.array(
            [day for day in days if archive_name(day) in file_names], pa.date32()
        )
        listed_df = self.archives.sparkSession.createDataFrame(
            pa.table({"file_date": listed_days})
        )
        return listed_df.withColumns(
            {"outcome": F.lit(UNREADABLE), "feed_rows": F.lit(0)}
        )


@contextmanager
def open_archives(
    archives: DataFrame, filters: FilterSettings, receipts_by: Sequence[str] = ()
) -> Iterator[FeedBatch]:
    """Count and filter archive lines in a single decompression pass.

    Most lines don't mention the focal country and are counted without being split. Rejected lines
    are aggregated map-side to one count per day, so only matching reports are shuffled and cached.
    `receipts_by` lists additional columns to group the counts by.
    """
    flagged = with_filter_progress(
        unpack_archives(archives, only_containing=filters.focal), filters
    )
    matching_report = F.when(
        passes_filters_through(), F.struct("archive_id", "line_no", *REPORT_FIELDS)
    )
    grouped = flagged.groupBy(
        "file_date", "outcome", *receipts_by, matching_report.alias("kept")
    )
    with cached(grouped.agg(F.count("line_no").alias("feed_rows"))) as counts:
        reports = counts.filter("kept IS NOT NULL").select("file_date", "kept.*")
        keyed_reports = reports.withColumn(
            "row_seq", F.xxhash64("archive_id", "line_no")
        )
        yield FeedBatch(counts.drop("kept"), parse_measures(keyed_reports))

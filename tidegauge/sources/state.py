"""Persistent state for the update jobs.

    saves/00000001/reports/event_month=201901/   filtered reports, Parquet
    saves/00000001/ledger/                       full ledger snapshot as of this save, CSV
    totals/00000001/                             monthly totals of the store, CSV
    index/00000001/                              the published monthly index, CSV

Saves are incremental: each appends only the reports for its own days, so a daily run writes one day
of data regardless of the history size. A save's reports and ledger are committed atomically when it
is marked complete. Uncommitted writes are invisible to readers, and no day can be counted twice.

Reports are stored unmerged, so an event's mean score is always computed from its individual reports
and does not depend on how they were split across runs. They are partitioned by event month, so a
run only re-merges the months that it changed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.frames import empty_frame
from tidegauge.functions.dates import is_in_days
from tidegauge.operators.calendar import collect_days
from tidegauge.operators.events import event_month, score_events
from tidegauge.operators.ledger import LEDGER_SCHEMA, OK
from tidegauge.operators.totals import TOTALS_SCHEMA, compute_monthly_totals
from tidegauge.schemas import TYPED_REPORT_SCHEMA
from tidegauge.settings import DEFAULT_SETTINGS, Settings
from tidegauge.sources.folders import Folder, VersionedFolder
from tidegauge.sources.published import (
    INDEX_SCHEMA,
    PublishedCsv,
    read_calendar_csv,
    write_calendar_csv,
)

# `archive_id` and `line_no` are null unless a report came from an archive. `save` is null for
# reports in an adopted (external) table.
STORE_SCHEMA = f"row_seq BIGINT, file_date DATE, {TYPED_REPORT_SCHEMA}, archive_id BIGINT, line_no BIGINT, save INT"
STORE_ORDER = ("file_date", "archive_id", "line_no", "row_seq")

# `save` is the save that first ingested the day. `stream_batch` is the last micro-batch that
# appended to it, if any.
SAVED_LEDGER_SCHEMA = f"{LEDGER_SCHEMA}, save INT, stream_batch BIGINT"

_BASE_MARKER = "_BASE"
_ADOPTED_MARKER = "_ADOPTED"

# Marker file that records the last save included in a table derived from the store.
LAST_SAVE_FILE = "_SAVE"

# Fallback `event_month` partition for reports whose day is not marked as ingested in the ledger.
_UNLOGGED = "unlogged"


class StateFolder:
    """Manages the event store, ledger and published index. A missing folder means empty state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self.index = PublishedCsv(spark, f"{path}/index", INDEX_SCHEMA)
        self._saves = VersionedFolder(spark, f"{path}/saves")
        self._totals = VersionedFolder(spark, f"{path}/totals")

    def last_replacement(self) -> int:
        """Return the latest save that replaced the entire state, or 0 if there is none."""
        base_versions = set(self._saves.marked(_BASE_MARKER))
        return max(base_versions.intersection(self._saves.complete()), default=0)

    def saves(self) -> list[int]:
        """Return the active saves: the last full replacement and all later incremental saves."""
        base_version = self.last_replacement()
        return [
            version for version in self._saves.complete() if version >= base_version
        ]

    def ledger(self) -> DataFrame:
        """Return the current ledger, with one entry per processed day."""
        return self._ledger_in(self._saves.current())

    def store(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the stored reports, optionally pruning partitions to the given event months.

        An adopted store may contain partial data for a day that is missing from its ledger. Those
        rows are excluded once a later save has successfully ingested that day.
        """
        saves = self.saves()
        month_glob = "*" if months is None else f"{{{','.join(months)}}}"
        paths = self._saves.find(saves, f"reports/event_month={month_glob}")
        partitioned_df = self._read(
            [path for path in paths if not path.endswith(_UNLOGGED)]
        )
        unpartitioned_df = self._unfiled(saves, read_after=0, how="left_anti")
        if months is not None:
            unpartitioned_df = unpartitioned_df.filter(event_month().isin(*months))
        return partitioned_df.unionByName(unpartitioned_df)

    def months_changed_since(self, save: int) -> set[str] | None:
        """Return the event months whose reports changed after `save`. None means all months."""
        saves = self.saves()
        if save not in saves:
            return None
        added_paths = self._saves.find(
            saves[saves.index(save) + 1 :], "reports/event_month=*"
        )
        superseded_df = self._unfiled(saves, read_after=save, how="left_semi").select(
            event_month()
        )
        months = {path.rpartition("=")[2] for path in added_paths}
        return months.union(month for (month,) in superseded_df.distinct().collect())

    def totals(self) -> DataFrame:
        """Refresh and return the store's monthly totals, recomputing only the changed months."""
        latest_save = max(self.saves(), default=0)
        last_aggregated_save = int(self._totals.current_note(LAST_SAVE_FILE) or 0)
        if last_aggregated_save != latest_save:
            months = self.months_changed_since(last_aggregated_save)
            totals_df = compute_monthly_totals(self.store(months), STORE_ORDER)
            if months is not None:
                is_unchanged = ~F.col("event_month").isin(*months)
                totals_df = totals_df.union(self._saved_totals().filter(is_unchanged))
            with self._totals.next() as version:
                write_calendar_csv(totals_df, self._totals.path(version))
                self._totals.mark(version, LAST_SAVE_FILE, str(latest_save))
        return self._saved_totals()

    def events(self, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """Return the stored reports as scored events, the input to the index and the analyses."""
        focal = settings.filters.focal
        return score_events(
            self.store(), settings.index, focal=focal, order=STORE_ORDER
        )

    def add(self, reports_df: DataFrame, entries_df: DataFrame) -> None:
        """Append reports and upsert the ledger entries for their days.

        `entries_df` must have one entry per day. Each replaces any existing entry for that day.
        """
        unchanged_df = self.ledger().filter(
            ~is_in_days("file_date", collect_days(entries_df))
        )
        with self._saves.next() as version:
            ledger_df = unchanged_df.unionByName(
                _conform_to_schema(entries_df, SAVED_LEDGER_SCHEMA, version)
            )
            self._write(
                version, reports_df.withColumn("event_month", event_month()), ledger_df
            )

    def replace(self, reports_df: DataFrame, ledger_df: DataFrame) -> None:
        """Write a full store and its ledger (one entry per day), superseding all earlier saves."""
        ingested_days_df = ledger_df.filter(F.col("status") == OK).selectExpr(
            "file_date", "true AS is_read"
        )
        partition_value = F.when(F.col("is_read"), event_month()).otherwise(_UNLOGGED)
        flagged_df = reports_df.join(F.broadcast(ingested_days_df), "file_date", "left")
        with_month_df = flagged_df.withColumn("event_month", partition_value)
        with self._saves.next() as version:
            self._write(
                version,
                with_month_df,
                _conform_to_schema(ledger_df, SAVED_LEDGER_SCHEMA, version),
            )
            self._saves.mark(version, _BASE_MARKER)

    def adopt(self, store_path: str, ledger_df: DataFrame) -> None:
        """Like `replace`, but reference an existing Parquet table of reports without copying it.

        The table is never written to and must not change until the next compaction. Until then it
        is not partitioned by month either. If the table does not exist, the store starts empty.
        """
        store_folder = Folder(self.spark, store_path)
        if not store_folder.exists():
            self.replace(empty_frame(self.spark, STORE_SCHEMA), ledger_df)
            return
        with self._saves.next() as version:
            entries_df = _conform_to_schema(ledger_df, SAVED_LEDGER_SCHEMA, version)
            write_calendar_csv(entries_df, f"{self._saves.path(version)}/ledger")
            self._saves.mark(version, _ADOPTED_MARKER, store_folder.full_path())
            self._saves.mark(version, _BASE_MARKER)

    def compact(self) -> None:
        """Compact the active saves into a single self-contained save."""
        self.replace(self.store(), self.ledger())

    def superseded_paths(self) -> list[str]:
        """Return the paths of saves, totals and index versions that new readers no longer use.

        The library never deletes them, because an existing reader may still be using them.
        """
        paths = self._saves.paths_before(self.last_replacement())
        for versions in (self._totals, self.index.versions):
            paths += versions.paths_before(max(versions.complete(), default=0))
        return paths

    def _ledger_in(self, save_path: str | None) -> DataFrame:
        return read_calendar_csv(
            self.spark, save_path and f"{save_path}/ledger", SAVED_LEDGER_SCHEMA
        )

    def _saved_totals(self) -> DataFrame:
        return read_calendar_csv(self.spark, self._totals.current(), TOTALS_SCHEMA)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).parquet(*paths)

    def _unfiled(self, saves: list[int], read_after: int, how: str) -> DataFrame:
        """Join the reports not partitioned by month against later ingestions of the same days."""
        adopted_versions = set(saves).intersection(self._saves.marked(_ADOPTED_MARKER))
        paths = [
            self._saves.marker_text(version, _ADOPTED_MARKER)
            for version in adopted_versions
        ]
        paths += self._saves.find(saves, f"reports/{{part-*,event_month={_UNLOGGED}}}")
        if not paths:
            return self._read(paths)
        ingested_df = self.ledger().filter(
            (F.col("status") == OK) & (F.col("save") > read_after)
        )
        days_df = F.broadcast(
            ingested_df.selectExpr("file_date AS day", "save AS read_in")
        )
        is_superseded = F.expr(
            f"day = file_date AND read_in > coalesce(save, {saves[0]})"
        )
        return self._read(paths).join(days_df, is_superseded, how)

    def _write(self, version: int, reports_df: DataFrame, ledger_df: DataFrame) -> None:
        path = self._saves.path(version)
        conformed_df = _conform_to_schema(
            reports_df, f"{STORE_SCHEMA}, event_month STRING", version
        )
        # Few reports pass the filters, so rebalance to avoid writing small files from each scan task.
        rebalanced_df = conformed_df.hint("rebalance", "event_month")
        rebalanced_df.write.partitionBy("event_month").parquet(f"{path}/reports")
        write_calendar_csv(ledger_df, f"{path}/ledger")


def _conform_to_schema(df: DataFrame, schema: str, save: int) -> DataFrame:
    """Conform rows to a storage schema and fill in `save`, preserving existing save numbers."""
    return df.to(StructType.fromDDL(schema)).fillna({"save": save})

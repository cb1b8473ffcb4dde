"""Small CSV outputs for analysts and dashboards: the ledger, daily volumes and monthly index."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.frames import empty_frame
from tidegauge.operators.index import CODE_COLUMNS, CODE_PREFIX, code_columns
from tidegauge.sources.folders import Folder, VersionedFolder

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

INDEX_TYPES = {
    "month": "DATE",
    "conflict_events": "BIGINT",
    "weighted_events": "DOUBLE",
    "avg_goldstein": "DOUBLE",
    "total_mentions": "BIGINT",
    "feed_total": "BIGINT",
    "events_per_100k": "DOUBLE",
    "weighted_per_100k": "DOUBLE",
    "goldstein_inv": "DOUBLE",
    "idx_count": "DOUBLE",
    "idx_weighted": "DOUBLE",
    "idx_goldstein": "DOUBLE",
    "index_value": "DOUBLE",
    "index_smooth": "DOUBLE",
    "category": "STRING",
    **dict.fromkeys(CODE_COLUMNS.values(), "BIGINT"),
}
INDEX_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in INDEX_TYPES.items())

_SCHEMA_FILE = "_SCHEMA"
_CURRENT_FILE = "current.csv"


class NoIndex(FileNotFoundError):
    """Raised when no published index exists at the given path."""


def format_csv_fields(*values: Column | str) -> Column:
    """Format values as CSV fields, with the same quoting as the published tables."""
    return F.to_csv(F.struct(*values), CSV_OPTIONS)


def write_calendar_csv(df: DataFrame, path: str) -> None:
    """Write a table with one row per day or month as a single CSV, sorted by its first column."""
    df.coalesce(1).sortWithinPartitions(df.columns[0]).write.options(**CSV_OPTIONS).csv(
        path
    )


def read_calendar_csv(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    """Read a daily or monthly CSV, validating its header against `schema`.

    Returns an empty DataFrame if `path` is None.
    """
    if path is None:
        return empty_frame(spark, schema)
    return (
        spark.read.options(**CSV_OPTIONS, enforceSchema=False).schema(schema).csv(path)
    )


class PublishedCsv:
    """A versioned CSV table with one row per day or month, fully replaced on each publish.

    Each version stores its own schema. `schema` is the fallback used before the first publish.

    `file` is a copy of the current version at a stable path. Once a version is complete, the copy
    is overwritten in place if it differs. `read` loads the version itself, not the copy.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, path)
        self.versions = VersionedFolder(spark, path)
        self.file = f"{self._folder.path}/{_CURRENT_FILE}"

    def replace(self, df: DataFrame) -> str:
        """Publish `df` as the current version and return its path."""
        with self.versions.next() as version:
            write_calendar_csv(df, self.versions.path(version))
            schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
            self.versions.mark(version, _SCHEMA_FILE, schema_ddl)
        csv_text = self.text()
        if not self._folder.has_note(_CURRENT_FILE, csv_text):
            self._folder.write_note(_CURRENT_FILE, csv_text, rewrite=True)
        return self.versions.path(version)

    def text(self) -> str | None:
        """Return the current version as CSV text, or None if nothing has been published."""
        if path := self.versions.current():
            version_folder = Folder(self._spark, path)
            return "".join(
                map(version_folder.read_note, version_folder.matches("*.csv"))
            )
        return None

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing has been published."""
        path = self.versions.current()
        schema = self._schema
        if path and (version_folder := Folder(self._spark, path)).matches(_SCHEMA_FILE):
            schema = version_folder.read_note(_SCHEMA_FILE)
        return read_calendar_csv(self._spark, path, schema)


def read_index(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str] | None = None,
    *,
    fill_codes: bool = True,
) -> DataFrame:
    """Read a monthly index CSV, resolving columns by name regardless of their order.

    `column_mapping` maps source column names to this project's names. Missing code columns are
    filled with zero, or omitted if `fill_codes` is False. If the index has no rows, this logs a
    warning and returns an empty DataFrame.
    """
    if not Folder(spark, path).exists():
        raise NoIndex(f"There is no index at {path}. Run an update first.")
    raw_df = spark.read.csv(path, header=True).withColumnsRenamed(
        dict(column_mapping or {})
    )
    if raw_df.isEmpty():
        log.warning("The index at %s is empty. Run an update first.", path)
        return empty_frame(spark, INDEX_SCHEMA)
    missing = set(INDEX_TYPES) - set(raw_df.columns)
    if missing_required := missing - set(CODE_COLUMNS.values()):
        raise ValueError(
            f"the index at {path} lacks the columns {sorted(missing_required)}"
        )
    codes = [
        name[len(CODE_PREFIX) :]
        for name in raw_df.columns
        if name.startswith(CODE_PREFIX)
    ]
    types = INDEX_TYPES | dict.fromkeys(code_columns(codes).values(), "BIGINT")
    output_columns = [name for name in types if fill_codes or name not in missing]
    return raw_df.selectExpr(
        *(
            f"CAST({0 if name in missing else name} AS {types[name]}) AS {name}"
            for name in output_columns
        )
    )

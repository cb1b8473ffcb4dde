"""Cluster utilities: shared storage for intermediate tables and shipping code to executors."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tidegauge.sources.folders import Folder

# Optional configs for a new session. Jobs run the same few plans for every save and every batch,
# so they benefit from caching generated code and from disabling call-site tracking.
SESSION_TUNING = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory accessible to all executors. It is deleted when the application exits."""
    folder = Folder(spark, _get_shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder.path


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidegauge-"))
    return sc.getCheckpointDir()


def materialise(df: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write `df` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    return _write_and_reload(
        df, f"{create_temp_dir(df.sparkSession, prefix)}/rows", **options
    )


def _write_and_reload(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `df` as Parquet and read it back.

    `df` is never recomputed, so its shuffle files are cleaned up as soon as the write finishes.
    """
    with default_setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config for the duration of a `with` block, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


class TempTables:
    """Intermediate tables in shared storage that are deleted when the `with` block exits.

    This limits a multi-step job's disk usage to the steps in progress. The result must be written
    elsewhere before the block exits.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._root = (
            Folder(spark, _get_shared_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"
        )
        self._tables: list[tuple[DataFrame, Folder]] = []

    def __enter__(self) -> TempTables:
        self._root.create_temporary()
        return self

    def __exit__(self, *_: object) -> None:
        self._root.remove_temporary()

    def write(self, df: DataFrame, **options: str) -> DataFrame:
        """Write `df` with the given Parquet options and read it back."""
        folder = self._root / str(len(self._tables))
        folder.create_temporary()
        table = _write_and_reload(df, f"{folder.path}/rows", **options)
        self._tables.append((table, folder))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `write`. They must not be read afterwards."""
        for table, folder in self._tables:
            if any(table is released for released in tables):
                folder.remove_temporary()


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's functions with each task, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

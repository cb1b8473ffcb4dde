"""Parquet tables used as streaming sinks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.frames import read_parquet_or_empty
from tidegauge.sources.folders import VersionedFolder

BATCHES_PER_COMPACTION = 100


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: batches append changed rows, and reads return the latest row per key.

    Write cost therefore scales with the number of changed rows, not the table size. Replays are
    idempotent, because the re-appended rows are deduplicated on read. Periodic compaction copies
    the latest rows to a new generation, which bounds the number of batches that readers must scan.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    @property
    def _generations(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}-compacted")

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            self.compact()
        versioned_df = updates_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        versioned_df.write.mode("append").parquet(
            self._generations.current() or self.path
        )

    def compact(self) -> None:
        """Write the latest row per key to a new generation, superseding the older generations."""
        latest_df = self._newest_versions(self.versions())
        with self._generations.next() as generation:
            latest_df.write.parquet(self._generations.path(generation))

    def superseded_paths(self) -> list[str]:
        """Return the paths of generations that new readers no longer use and that may be deleted."""
        committed = self._generations.complete()
        return (
            [self.path, *self._generations.paths_before(committed[-1])]
            if committed
            else []
        )

    def versions(self) -> DataFrame:
        """Return all row versions in the current generation, each with its `batch_id`."""
        path = self._generations.current() or self.path
        return read_parquet_or_empty(
            self.spark, path, f"{self.schema}, batch_id BIGINT"
        )

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest row per key. `versions_df` must contain every version of its keys."""
        return self._newest_versions(versions_df).drop("batch_id")

    def read(self) -> DataFrame:
        return self.newest(self.versions())

    def _newest_versions(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch_id"))
        )
        return versions_df.withColumn("age", version_rank).filter("age = 1").drop("age")

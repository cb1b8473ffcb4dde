"""Base class for streaming jobs, providing an output folder, checkpointing and run modes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidegauge.runtime import default_setting, create_temp_dir
from tidegauge.settings import DEFAULT_SETTINGS, Settings
from tidegauge.sources.folders import Folder

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass
class StreamJob(ABC):
    """A streaming job that maintains one result. Its tables and checkpoint are stored in `folder`."""

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULT_SETTINGS

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start or resume the job. Keyword arguments are passed to `DataStreamWriter.trigger`.

        There is no watermark, so state grows without bound. It is stored in RocksDB rather than on
        the heap, unless the session or an existing checkpoint specifies another provider.
        """
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with default_setting(self.spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def replay(
        self, df: DataFrame, num_batches: int = 3, by: Column | None = None
    ) -> DataFrame:
        """Replay a stored table through the job, out of order, and return the result.

        Rows are hash-partitioned into batches on `by`, which defaults to the first column. The job
        stops after each batch and resumes from its checkpoint, simulating scheduled runs.
        """
        staging_dir = (
            Folder(self.spark, create_temp_dir(self.spark, "replay")) / "deliveries"
        )
        landing_dir = Folder(self.spark, create_temp_dir(self.spark, "landing"))
        bucket = F.pmod(
            F.xxhash64(df.columns[0] if by is None else by), F.lit(num_batches)
        )
        df.withColumn("delivery", bucket).write.partitionBy("delivery").parquet(
            staging_dir.path
        )
        reader = self.spark.readStream.schema(df.schema)
        stream_df = reader.parquet(landing_dir.path, recursiveFileLookup=True)
        for partition in staging_dir.matches("delivery=*"):
            (staging_dir / partition).move_to(landing_dir / partition)
            self.catch_up(stream_df)
        return self.result()

"""Incrementally update the store, the ledger and the published index as archives arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidegauge.dataset import DataDir, create_state_from_history, read_table
from tidegauge.functions.dates import is_in_days
from tidegauge.operators.calendar import collect_days
from tidegauge.operators.ledger import OK, READ
from tidegauge.plans.updates import publish_index
from tidegauge.sources.archives import archive_name
from tidegauge.sources.feeds import open_archives
from tidegauge.sources.state import StateFolder
from tidegauge.streaming.job import StreamJob


class IndexStream(StreamJob):
    """Ingests archives and publishes the index, using the same state folder as the batch jobs.

    State is kept in that folder rather than in Spark's state store, because one late report can
    change the baseline and thresholds for every month. Days recorded by a batch job are final. Days
    first ingested by the stream continue to accept new archives.
    """

    @property
    def state(self) -> StateFolder:
        return StateFolder(self.spark, self.folder)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, archives_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch, recording its ID on each updated day so replays are idempotent."""
        ledger_df = self.state.ledger()
        last_batch_id = F.col("stream_batch")
        skipped_days = collect_days(
            ledger_df.filter(last_batch_id.isNull() | (last_batch_id >= batch_id))
        )
        pending_df = archives_df.filter(
            ~is_in_days("file_name", skipped_days, archive_name)
        )
        with open_archives(pending_df, self.settings.filters) as delivery:
            ingested_df = delivery.receipts.filter(F.col("outcome") == READ)
            new_counts_df = ingested_df.groupBy("file_date").agg(
                F.sum("feed_rows").alias("added")
            )
            entries_df = new_counts_df.join(
                F.broadcast(ledger_df), "file_date", "left"
            ).withColumns(
                {
                    "total_events": F.expr("coalesce(total_events, 0) + added"),
                    "status": F.lit(OK),
                    "stream_batch": F.lit(batch_id),
                }
            )
            self.state.add(delivery.kept_reports, entries_df)
        publish_index(self.state, self.settings)

    def result(self) -> DataFrame:
        """Return the published index, building it from the current state if none exists yet."""
        if self.state.index.versions.current() is None:
            publish_index(self.state, self.settings)
        return self.state.index.read()


def stream_index_update(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Update the store, ledger and published index as archives arrive, resuming across restarts."""
    job = IndexStream(spark, create_state_from_history(spark, data_dir).path)
    return job.replay(read_table(spark, data_dir, "feed_archives"))

"""Completeness and consistency checks for the ledger and the report store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History
from tidegauge.functions.dates import month_start
from tidegauge.operators.calendar import fill_days
from tidegauge.operators.ledger import OK


def audit_ledger(entries: DataFrame, stored_reports: DataFrame) -> DataFrame:
    """Count days by status, days with conflicting entries and orphan rows per month.

    Orphan rows are stored reports whose file date is not logged as ok in the ledger.
    """
    entry_values = F.struct("status", "total_events")
    logged_days = entries.groupBy("file_date").agg(
        F.min_by(F.col("status") == OK, "entry_seq").alias("is_ok"),
        (F.min(entry_values) != F.max(entry_values)).alias("conflicting"),
    )
    stored_counts = stored_reports.groupBy("file_date").agg(
        F.count("*").alias("stored")
    )
    days = fill_days(
        logged_days.join(stored_counts, "file_date", "full"), "file_date"
    ).fillna({"stored": 0})
    is_ok = F.col("is_ok")
    return days.groupBy(month_start("file_date")).agg(
        F.count_if(is_ok).alias("ok_days"),
        F.count_if(~is_ok).alias("missing_days"),
        F.count_if(is_ok.isNull()).alias("unlogged_days"),
        F.count_if("conflicting").alias("conflicting_days"),
        F.sum("stored").alias("stored_rows"),
        F.sum(F.when(is_ok, 0).otherwise(F.col("stored"))).alias("orphan_rows"),
    )


def ledger_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find gaps and conflicting entries in the ledger, and orphan rows from interrupted runs."""
    history = History(spark, data_dir)
    return audit_ledger(history.entries(), history.reports())

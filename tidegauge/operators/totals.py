"""Pre-aggregated monthly totals, used to build the index without scanning the stored reports.

All reports of an event share its date, so each event month can be merged and aggregated
independently. Totals are grouped by root code, so they stay valid for any severities and weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.parsing import parse_day
from tidegauge.operators.events import event_month, merge_into_events, severity_for_code
from tidegauge.operators.index import code_columns, build_index_from_rollup
from tidegauge.settings import Settings

TOTALS_SCHEMA = (
    "event_month STRING, root_code STRING, stored_events BIGINT, scored_events BIGINT, "
    "score_sum DOUBLE, mentions BIGINT"
)


def compute_monthly_totals(reports: DataFrame, order: Sequence[str]) -> DataFrame:
    """Count all events and aggregate the scored ones, by event month and root code."""
    events = merge_into_events(reports, order=order)
    return events.groupBy(event_month().alias("event_month"), "root_code").agg(
        F.count("*").alias("stored_events"),
        F.count("goldstein").alias("scored_events"),
        F.sum("goldstein").alias("score_sum"),
        F.sum(F.when(F.isnotnull("goldstein"), F.col("num_mentions"))).alias(
            "mentions"
        ),
    )


def build_index_from_totals(
    totals: DataFrame, volume: DataFrame, settings: Settings
) -> DataFrame:
    """Build the same index as `build_index` from totals, plus a count per configured root code."""
    month = parse_day(F.concat("event_month", F.lit("01")))
    root_code = F.col("root_code")
    event_count = F.col("scored_events")
    counts_by_code = (
        F.sum(F.when(root_code == code, event_count)).alias(name)
        for code, name in code_columns(settings.filters.root_codes).items()
    )
    valid_totals = totals.withColumn("month", month).filter(
        "month IS NOT NULL AND scored_events > 0"
    )
    monthly = valid_totals.groupBy("month").agg(
        F.sum(event_count).alias("conflict_events"),
        F.sum(event_count * severity_for_code(root_code, settings.index)).alias(
            "weighted_events"
        ),
        (F.sum("score_sum") / F.sum(event_count)).alias("avg_goldstein"),
        F.sum("mentions").alias("total_mentions"),
        *counts_by_code,
    )
    return build_index_from_rollup(monthly, volume, settings.index)

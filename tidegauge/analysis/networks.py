"""Graph analyses: events linked by shared articles, and countries linked by hostile events."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.dataset import DataDir, History, read_table
from tidegauge.functions.dates import month_start
from tidegauge.functions.parsing import finite_or_null
from tidegauge.functions.text import is_article_url
from tidegauge.operators.events import (
    filter_valid_events,
    event_key,
    score_events,
    filter_worldwide_reports,
)
from tidegauge.operators.graph import connected_components
from tidegauge.operators.skew import with_group_totals
from tidegauge.runtime import materialise, register_pickle_by_value

register_pickle_by_value(__name__)

DAMPING = 0.85
_RANK_TOLERANCE = 1e-12


def group_into_stories(reports: DataFrame) -> DataFrame:
    """Assign each scored event to a story, a connected component of events that share articles."""
    url = F.col("source_url")
    keyed = reports.select(
        "row_seq",
        event_key().alias("event"),
        finite_or_null(F.col("goldstein")).alias("score"),
        F.when(is_article_url(url), url).alias("article"),
    )
    event_aggs = {"event_id": F.min("row_seq"), "goldstein": F.avg("score")}
    with_event_ids = with_group_totals(keyed, "event", event_aggs, spread_by="row_seq")
    valid_reports = filter_valid_events(
        with_event_ids.withColumn("sqldate", F.col("event.sqldate"))
    )
    citations = materialise(
        valid_reports.select("row_seq", "event_id", "event_date", "article"),
        "citations",
    )

    # Linking each event to its article's lowest event id gives the same components as all pairs.
    with_article = citations.filter("article IS NOT NULL").withColumnRenamed(
        "event_id", "a"
    )
    edges = with_group_totals(
        with_article, "article", {"b": F.min("a")}, spread_by="row_seq"
    )
    components = connected_components(edges).toDF("event_id", "component")

    events = citations.filter("row_seq = event_id").join(components, "event_id", "left")
    members = events.selectExpr(
        "event_id", "event_date", "coalesce(component, event_id) AS story"
    )
    story_aggs = {
        "story_id": F.min("event_id"),
        "story_events": F.count("*"),
        "story_start": F.min("event_date"),
        "story_end": F.max("event_date"),
    }
    stories = with_group_totals(members, "story", story_aggs, spread_by="event_id")
    return stories.select("event_id", *story_aggs)


def _compute_monthly_pagerank(edges: pd.DataFrame) -> pd.DataFrame:
    node_ids, countries = pd.factorize(
        pd.concat([edges["a1_country"], edges["a2_country"]])
    )
    actor, target = np.split(node_ids, 2)
    severity = edges["severity"].to_numpy()
    num_nodes = len(countries)
    sent = np.bincount(actor, severity, num_nodes)
    received = np.bincount(target, severity, num_nodes)
    weight = severity / sent[actor]

    score = np.full(num_nodes, 1 / num_nodes)
    delta = 1.0
    while delta > _RANK_TOLERANCE:
        incoming = (
            np.bincount(target, score[actor] * weight, num_nodes)
            + score[sent == 0].sum() / num_nodes
        )
        new_score = (1 - DAMPING) / num_nodes + DAMPING * incoming
        score, delta = new_score, np.abs(new_score - score).sum()
    columns = {"country": countries, "sent": sent, "received": received, "score": score}
    return pd.DataFrame({"month": edges["month"].iloc[0], **columns})


def rank_targets(events: DataFrame) -> DataFrame:
    """Compute monthly PageRank over countries, with hostile events as severity-weighted edges.

    Events are aggregated into one edge per country pair. A month's graph is then bounded by the
    number of countries, so it can be solved in a single task without iterative shuffles.
    """
    edges = events.groupBy(month_start("event_date"), "a1_country", "a2_country").agg(
        F.sum("severity").alias("severity")
    )
    return edges.groupBy("month").applyInPandas(
        _compute_monthly_pagerank,
        "month DATE, country STRING, sent DOUBLE, received DOUBLE, score DOUBLE",
    )


def story_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster events into stories by transitively following shared articles."""
    return group_into_stories(History(spark, data_dir).reports())


def hostility_rank(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each month's countries by their centrality as targets of hostile events."""
    feed = read_table(spark, data_dir, "feed_reports")
    return rank_targets(score_events(filter_worldwide_reports(feed)))

"""Registry of named queries. Each takes a Spark session and a folder of input tables."""

from tidegauge.analysis import (
    drilldown,
    escalation,
    hotspots,
    neighbours,
    networks,
    revisions,
    timeseries,
    uncertainty,
)
from tidegauge.models import outlook, places, relations, relevance, topics
from tidegauge.plans import (
    dashboard,
    ingest,
    schedule,
    serving,
    updates,
    variants,
    watches,
)
from tidegauge.quality import (
    coverage,
    feed,
    filters,
    ledger,
    lines,
    namesakes,
    syndication,
)
from tidegauge.streaming import index, monitors, reports

QUERIES = {
    query.__name__: query
    for query in (
        updates.scored_events,
        updates.monthly_rates,
        updates.rebuild_index,
        updates.incremental_update,
        updates.update_run_summary,
        updates.line_feed_update,
        updates.backfill_index,
        updates.resume_backfill,
        updates.refilter_history,
        schedule.replay_daily_schedule,
        ingest.scan_feed_lines,
        ingest.scan_archives,
        ingest.archive_receipts,
        ingest.classify_pending_days,
        ingest.filter_reports,
        ingest.merge_reports,
        ingest.upsert_event_store,
        ingest.update_ledger,
        serving.refresh_dashboard,
        dashboard.dashboard_series,
        dashboard.dashboard_headline,
        dashboard.dashboard_components,
        dashboard.dashboard_category_runs,
        dashboard.dashboard_detail_table,
        dashboard.dashboard_code_series,
        dashboard.weight_grid_sensitivity,
        variants.counterpart_index,
        variants.sea_area_index,
        variants.watch_profile_index,
        watches.watch_code_counts,
        variants.all_pairs_index,
        variants.rolling_daily_index,
        lines.quarantine_feed_lines,
        feed.feed_quality_report,
        feed.feed_volume_anomalies,
        feed.report_lag_profile,
        feed.approx_mention_quantiles,
        ledger.ledger_coverage,
        filters.filter_funnel,
        filters.keyword_yield,
        filters.missed_keyword_reports,
        filters.frequent_hostile_places,
        namesakes.namesake_places,
        coverage.outlet_dependence,
        coverage.fixed_panel_rates,
        coverage.merge_effect,
        coverage.approx_distinct_coverage,
        syndication.syndicated_outlets,
        drilldown.index_change_attribution,
        drilldown.event_cube,
        drilldown.top_events_per_month,
        revisions.index_vintages,
        revisions.nowcast_late_events,
        escalation.response_times,
        escalation.escalation_episodes,
        escalation.escalation_transitions,
        hotspots.hotspot_grid,
        hotspots.hotspot_regions,
        neighbours.nearby_duplicate_events,
        timeseries.burst_days,
        timeseries.counterpart_lead_lag,
        timeseries.index_changepoints,
        networks.story_clusters,
        networks.hostility_rank,
        uncertainty.index_confidence_bands,
        relevance.review_sample,
        relevance.relevance_classifier,
        relevance.suggest_keywords,
        relevance.keyword_precision,
        outlook.forecast_counterpart_rates,
        outlook.escalation_risk,
        relations.learned_component_weights,
        relations.pair_behaviour_clusters,
        topics.story_topics,
        places.resolve_place_aliases,
        places.place_alias_effect,
        index.stream_index_update,
        reports.stream_filter_lines,
        reports.stream_watch_matches,
        reports.stream_merge_events,
        reports.stream_daily_volume,
        monitors.stream_surge_alerts,
        monitors.stream_episodes,
    )
}

WITH totals AS (
    SELECT m.month, m.feed_total, count(e.event_id) AS events,
           coalesce(sum(e.reports), 0)::BIGINT AS reports,
           coalesce(sum(e.num_mentions), 0)::BIGINT AS mentions,
           max(e.reports) / sum(e.reports) AS top_event_share, 0 AS series, 2019 AS base_year
    FROM {{monthly_rates}} m
    LEFT JOIN {{scored_events}} e ON date_trunc('month', e.event_date) = m.month
    GROUP BY m.month, m.feed_total)
SELECT month, events, reports, mentions, {{rebased measure=events/feed_total}} AS idx_events,
       {{rebased measure=reports/feed_total}} AS idx_reports,
       {{rebased measure=mentions/feed_total}} AS idx_mentions, top_event_share
FROM totals

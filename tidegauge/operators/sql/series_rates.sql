-- Monthly rates for each `series` of `series_events`, normalised by `series_volume`.
WITH spans AS (
    SELECT series, base_year, date_trunc('month', min(event_date)) AS lo, max(event_date) AS hi
    FROM series_events GROUP BY ALL),
totals AS (
    SELECT s.series, s.base_year, v.month,
           count(e.event_date) AS conflict_events,
           coalesce(sum(e.severity), 0) AS weighted_events,
           avg(e.goldstein) AS avg_goldstein,
           coalesce(sum(e.num_mentions), 0)::BIGINT AS total_mentions,
           v.feed_total
    FROM spans s
    JOIN series_volume v ON v.month BETWEEN s.lo AND s.hi AND v.feed_total > 0
    LEFT JOIN series_events e ON e.series = s.series AND date_trunc('month', e.event_date) = v.month
    GROUP BY ALL)
SELECT *,
       conflict_events * 1e5 / feed_total AS events_per_100k,
       weighted_events * 1e5 / feed_total AS weighted_per_100k,
       -avg_goldstein AS goldstein_inv
FROM totals

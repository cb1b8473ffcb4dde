WITH sourced AS (
    SELECT *, date_trunc('month', file_date)::DATE AS month, {{outlet}} AS outlet
    FROM feed_reports),
panel AS (
    SELECT outlet FROM sourced GROUP BY outlet
    HAVING 4 * count(DISTINCT month) >= 3 * (SELECT count(DISTINCT month) FROM sourced)),
panel_rows AS (SELECT * FROM sourced SEMI JOIN panel USING (outlet)),
panel_store AS {{kept_reports feed_reports=panel_rows}},
feed_store AS {{kept_reports}},
counted AS (
    SELECT v.*,
           (SELECT count(DISTINCT outlet) FROM panel_rows WHERE month = v.month) AS panel_outlets,
           (SELECT count(*) FROM panel_rows WHERE month = v.month) AS panel_total,
           (SELECT count(*) FROM {{scored_events event_store=panel_store}}
            WHERE date_trunc('month', event_date) = v.month) AS panel_events,
           (SELECT count(*) FROM {{scored_events event_store=feed_store}}
            WHERE date_trunc('month', event_date) = v.month) AS feed_events
    FROM {{monthly_feed_volume}} v)
SELECT month, panel_outlets, panel_total, panel_events,
       panel_events * 1e5 / nullif(panel_total, 0) AS panel_per_100k,
       feed_events * 1e5 / feed_total AS feed_per_100k
FROM counted

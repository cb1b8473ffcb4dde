WITH sourced AS (
    SELECT *, date_trunc('month', {{real_date value_text=sqldate}})::DATE AS month,
           {{outlet}} AS outlet
    FROM {{filter_reports}} WHERE outlet IS NOT NULL),
shares AS (
    SELECT month, outlet, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
    FROM sourced GROUP BY month, outlet),
merged AS (
    SELECT month, count(DISTINCT outlet) AS outlets
    FROM sourced GROUP BY month, sqldate, a1_country, a2_country, event_code, action_geo)
SELECT month, sum(n)::BIGINT AS reports, count(*) AS outlets,
       first(outlet ORDER BY n DESC, outlet) AS top_outlet, max(share) AS top_share,
       sum(share * share) AS concentration,
       (SELECT count(*) FROM merged m WHERE m.month = s.month) AS events,
       (SELECT count(*) FROM merged m WHERE m.month = s.month AND m.outlets = 1)
           AS single_outlet_events
FROM shares s
GROUP BY month

WITH banded AS (
    SELECT *, date_trunc('month', file_date)::DATE AS month,
           file_date - {{real_date value_text=sqldate}} AS late,
           CASE WHEN late < 0 THEN 'future' WHEN late = 0 THEN 'same_day' WHEN late < 8 THEN 'week'
                WHEN late < 31 THEN 'month' WHEN late < 61 THEN 'two_months'
                WHEN late >= 61 THEN 'older' ELSE 'invalid' END AS lag_band,
           hostile AND paired AND located AS watched
    FROM {{tested_reports}})
SELECT month, lag_band, count(*) AS feed_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
       count(*) FILTER (watched) AS watched_rows,
       count(DISTINCT (sqldate, a1_country, a2_country, event_code, action_geo)) FILTER (watched)
           AS watched_events
FROM banded
GROUP BY month, lag_band

WITH rates AS {{daily_rates}},
countries AS (SELECT DISTINCT counterpart FROM {{scored_events}}),
asked AS (
    SELECT a.counterpart AS leader, b.counterpart AS follower, unnest(range(15))::INT AS lag_days
    FROM countries a JOIN countries b ON a.counterpart <> b.counterpart),
matched AS (
    SELECT asked.*, count(*) AS days,
           CASE WHEN count(*) >= 3 AND count(DISTINCT x.rate) > 1 AND count(DISTINCT y.rate) > 1
                THEN corr(x.rate, y.rate) END AS correlation
    FROM asked
    JOIN rates x ON x.counterpart = leader
    JOIN rates y ON y.counterpart = follower AND y.event_date = x.event_date + lag_days
    GROUP BY ALL)
SELECT leader, follower, lag_days, coalesce(days, 0) AS matched_days, correlation
FROM asked LEFT JOIN matched USING (leader, follower, lag_days)

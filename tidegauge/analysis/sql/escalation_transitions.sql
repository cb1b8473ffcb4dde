WITH levels AS (
    SELECT counterpart, action_geo, event_date, max(root_code) AS level
    FROM {{scored_events}} WHERE {{is_hostile}} GROUP BY ALL)
SELECT a.counterpart, a.level AS from_code, b.level AS to_code, count(*) AS transitions,
       avg(b.event_date - a.event_date) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY a.counterpart, a.level) AS probability
FROM levels a
ASOF JOIN levels b
    ON a.counterpart = b.counterpart AND a.action_geo = b.action_geo AND a.event_date < b.event_date
WHERE b.event_date - a.event_date <= 7
GROUP BY a.counterpart, a.level, b.level

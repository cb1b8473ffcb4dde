-- Each counterpart's events and rate on each day with volume.
WITH scored AS {{scored_events}},
grid AS (
    SELECT day, volume, unnest((SELECT list(DISTINCT counterpart) FROM scored)) AS counterpart
    FROM {{daily_volume}} WHERE volume > 0)
SELECT g.counterpart, g.day AS event_date, count(e.event_id) AS events,
       count(e.event_id) * 1e5 / g.volume AS rate
FROM grid g LEFT JOIN scored e ON e.counterpart = g.counterpart AND e.event_date = g.day
GROUP BY g.counterpart, g.day, g.volume

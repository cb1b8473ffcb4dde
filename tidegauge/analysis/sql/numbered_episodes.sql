-- The rows of `dated` that have a place, each with the first day of its episode.
SELECT *, max(opens) OVER (PARTITION BY counterpart, action_geo ORDER BY event_date) AS start_date
FROM (SELECT *, CASE WHEN count(*) OVER week_before = 0 THEN event_date END AS opens
      FROM dated WHERE action_geo IS NOT NULL
      WINDOW week_before AS (
          PARTITION BY counterpart, action_geo ORDER BY event_date
          RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))

WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY month)
              - row_number() OVER (PARTITION BY view_id, category ORDER BY month) AS island
    FROM {{dashboard_series}})
SELECT view_id, min(month) AS run_start,
       lead(min(month), 1, max(month)) OVER (PARTITION BY view_id ORDER BY min(month)) AS run_end,
       category, count(*) AS months
FROM islands
GROUP BY view_id, category, island

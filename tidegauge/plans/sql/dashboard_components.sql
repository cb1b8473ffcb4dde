SELECT view_id, month, component, weight,
       avg(level) OVER (PARTITION BY view_id, component ORDER BY month ROWS 2 PRECEDING) AS smoothed
FROM (SELECT view_id, month,
             unnest(['idx_weighted', 'idx_count', 'idx_goldstein']) AS component,
             unnest([w_weighted, w_count, w_goldstein]) AS weight,
             unnest([idx_weighted, idx_count, idx_goldstein]) AS level
      FROM {{view_months}} WHERE selected)

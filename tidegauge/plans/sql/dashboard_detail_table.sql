SELECT view_id, month, row_number() OVER (PARTITION BY view_id ORDER BY month DESC)::INT AS row_no,
       conflict_events, weighted_events, avg_goldstein, events_per_100k,
       index_value, index_smooth, category
FROM {{view_months}}
WHERE selected

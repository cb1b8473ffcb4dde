WITH shown AS {{view_months}},
overall AS (
    SELECT view_id, max(index_value) AS peak_index,
           first(month ORDER BY index_value DESC, month) FILTER (index_value IS NOT NULL)
               AS peak_month,
           min(month) AS data_from, max(month) AS data_through
    FROM shown GROUP BY view_id)
SELECT view_id, month AS latest_month, index_smooth AS latest_smooth,
       index_smooth - lag(index_smooth, 1, index_smooth) OVER (PARTITION BY view_id ORDER BY month)
           AS delta,
       category AS latest_category, conflict_events AS latest_events,
       peak_index, peak_month, data_from, data_through, as_of - data_through > 45 AS stale
FROM shown JOIN overall USING (view_id)
WHERE selected
QUALIFY month = max(month) OVER (PARTITION BY view_id)

SELECT view_id, month, index_value, index_smooth, category, p25, p75, p90
FROM {{view_months}}
WHERE selected

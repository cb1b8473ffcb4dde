WITH cells AS (
    SELECT date_trunc('month', file_date)::DATE AS month, field, cell,
           {{number value_text=cell}} AS amount
    FROM feed_reports
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (row_seq, file_date))))),
judged AS (
    SELECT *, CASE
        WHEN field = 'sqldate' THEN {{real_date value_text=cell}} IS NOT NULL
        WHEN field LIKE '%country' THEN regexp_full_match(cell, '[A-Z]{3}')
        WHEN field = 'event_code' THEN regexp_full_match(cell, '\d{3,4}')
        WHEN field = 'root_code' THEN regexp_full_match(cell, '0[1-9]|1\d|20')
        WHEN field = 'goldstein' THEN amount BETWEEN -10 AND 10
        WHEN field = 'num_mentions' THEN amount >= 1 AND amount = floor(amount)
        WHEN field = 'action_lat' THEN amount BETWEEN -90 AND 90
        WHEN field = 'action_long' THEN amount BETWEEN -180 AND 180
        WHEN field = 'source_url' THEN regexp_matches(lower(cell), '^https?://')
        ELSE true END AS is_valid
    FROM cells)
SELECT month, field, count(*) AS feed_rows, count(*) - count(cell) AS null_values,
       count(cell) FILTER (is_valid IS NOT TRUE) AS invalid_values,
       count(DISTINCT cell) AS distinct_values
FROM judged
GROUP BY ALL

WITH series_events AS (SELECT *, 0 AS series, 2019 AS base_year FROM {{scored_events}}),
series_volume AS {{monthly_volume}}
SELECT i.* EXCLUDE (series),
       count(*) FILTER (root_code = '13') AS code_13, count(*) FILTER (root_code = '14') AS code_14,
       count(*) FILTER (root_code = '15') AS code_15, count(*) FILTER (root_code = '16') AS code_16,
       count(*) FILTER (root_code = '17') AS code_17, count(*) FILTER (root_code = '18') AS code_18,
       count(*) FILTER (root_code = '19') AS code_19
FROM {{series_index}} i
LEFT JOIN series_events e ON date_trunc('month', e.event_date) = i.month
GROUP BY ALL

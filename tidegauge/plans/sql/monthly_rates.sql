WITH series_events AS (SELECT *, 0 AS series, 2019 AS base_year FROM {{scored_events}}),
series_volume AS {{monthly_volume}}
SELECT * EXCLUDE (series, base_year) FROM {{series_rates}}

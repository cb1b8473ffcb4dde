WITH series_events AS (
    SELECT *, country_a || country_b AS series, 2024 AS base_year FROM {{pair_events}}),
series_volume AS {{monthly_feed_volume}}
SELECT series[:3] AS country_a, series[4:] AS country_b, * EXCLUDE (series)
FROM {{short_series_index}}

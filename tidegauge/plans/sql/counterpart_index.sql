WITH series_events AS (SELECT *, counterpart AS series, 2019 AS base_year FROM {{scored_events}}),
series_volume AS {{monthly_volume}}
SELECT series AS counterpart, * EXCLUDE (series) FROM {{short_series_index}}

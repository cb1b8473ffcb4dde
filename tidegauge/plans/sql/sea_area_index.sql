WITH areas AS (
    SELECT keyword, CASE WHEN keyword IN ('diaoyu', 'east china sea', 'senkaku') THEN 'east'
                         WHEN keyword = 'taiwan strait' THEN 'strait' ELSE 'south' END AS series
    FROM (SELECT unnest({{keywords}}) AS keyword)),
series_events AS (
    SELECT DISTINCT e.*, series, 2019 AS base_year
    FROM {{scored_events}} e JOIN areas ON contains({{search_text}}, keyword)),
series_volume AS {{monthly_volume}}
SELECT series AS area, * EXCLUDE (series) FROM {{short_series_index}}

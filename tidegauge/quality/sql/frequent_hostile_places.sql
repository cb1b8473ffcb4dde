SELECT year(file_date)::INT AS file_year, action_geo, count(*) AS reports,
       regexp_matches(lower(action_geo), array_to_string({{keywords}}, '|')) AS watched
FROM feed_reports
WHERE {{is_hostile}} AND action_geo IS NOT NULL
GROUP BY file_year, action_geo
QUALIFY 200 * count(*) >= sum(count(*)) OVER (PARTITION BY file_year)

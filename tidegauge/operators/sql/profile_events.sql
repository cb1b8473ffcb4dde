-- The scored events of every watch profile.
WITH matched AS {{profile_matches}},
merged AS (
    SELECT profile_id, {{real_date value_text=sqldate}} AS event_date,
           first(root_code ORDER BY file_date, row_seq) AS first_code,
           avg(goldstein) AS goldstein, sum(num_mentions) AS num_mentions
    FROM {{typed_reports text_reports=matched}}
    GROUP BY profile_id, sqldate, a1_country, a2_country, event_code, action_geo)
SELECT merged.*, profile_id AS series, base_year,
       coalesce(list_filter(severities, lambda s: s.root_code = first_code)[1].severity, 1)
           AS severity
FROM merged JOIN watch_profiles USING (profile_id)
WHERE goldstein IS NOT NULL

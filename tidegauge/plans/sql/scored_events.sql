SELECT event_id, {{real_date value_text=sqldate}} AS event_date, a1_country, a2_country,
       if(a1_country = 'CHN', a2_country, a1_country) AS counterpart,
       event_code, action_geo, root_code,
       CASE root_code WHEN '14' THEN 1.2 WHEN '15' THEN 1.5 WHEN '16' THEN 1.8 WHEN '17' THEN 2.2
                      WHEN '18' THEN 2.8 WHEN '19' THEN 3.5 ELSE 1.0 END::DOUBLE AS severity,
       goldstein, num_mentions, reports, action_lat, action_long, source_url, file_date
FROM {{merged_events}}
WHERE event_date IS NOT NULL AND goldstein IS NOT NULL

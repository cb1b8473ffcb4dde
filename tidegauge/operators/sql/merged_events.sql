-- The reports in `event_store`, merged into one row per event.
SELECT sqldate, a1_country, a2_country, event_code, action_geo,
       any_value(root_code ORDER BY file_date, row_seq) AS root_code,
       avg(goldstein) FILTER (isfinite(goldstein)) AS goldstein,
       sum(coalesce(num_mentions, 1))::BIGINT AS num_mentions,
       any_value(action_lat ORDER BY file_date, row_seq) AS action_lat,
       any_value(action_long ORDER BY file_date, row_seq) AS action_long,
       any_value(source_url ORDER BY file_date, row_seq) AS source_url,
       min(file_date) AS file_date,
       count(*) AS reports,
       min(row_seq) AS event_id
FROM event_store
GROUP BY ALL

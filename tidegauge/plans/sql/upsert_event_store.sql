WITH new_days AS (SELECT file_date FROM feed_reports EXCEPT SELECT file_date FROM day_ledger),
combined AS (
    SELECT *, false AS is_new FROM event_store ANTI JOIN new_days USING (file_date)
    UNION ALL
    SELECT *, true FROM {{kept_reports}} SEMI JOIN new_days USING (file_date))
SELECT sqldate, a1_country, a2_country, event_code, action_geo,
       any_value(root_code ORDER BY is_new, file_date, row_seq) AS root_code,
       avg(goldstein) FILTER (isfinite(goldstein)) AS goldstein,
       sum(coalesce(num_mentions, 1))::BIGINT AS num_mentions,
       any_value(action_lat ORDER BY is_new, file_date, row_seq) AS action_lat,
       any_value(action_long ORDER BY is_new, file_date, row_seq) AS action_long,
       any_value(source_url ORDER BY is_new, file_date, row_seq) AS source_url,
       any_value(file_date ORDER BY is_new, file_date) AS file_date,
       count(*) AS reports,
       CASE avg(is_new::INT) WHEN 1 THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END
           AS change_type
FROM combined
GROUP BY ALL

WITH configured AS (SELECT DISTINCT profile_id, unnest(root_codes) AS root_code FROM watch_profiles)
SELECT i.profile_id, i.month, c.root_code, count(e.severity) AS events,
       coalesce(sum(e.severity), 0) AS weighted_events
FROM {{watch_profile_index}} i
JOIN configured c ON c.profile_id = i.profile_id AND c.root_code IS NOT NULL
LEFT JOIN {{profile_events}} e
       ON e.profile_id = i.profile_id AND e.first_code = c.root_code
      AND date_trunc('month', e.event_date) = i.month
GROUP BY ALL

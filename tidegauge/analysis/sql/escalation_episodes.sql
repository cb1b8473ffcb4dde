WITH dated AS {{scored_events}}
SELECT counterpart, action_geo, start_date, max(event_date) AS end_date,
       count(DISTINCT event_date) AS active_days, count(*) AS events,
       sum(num_mentions)::BIGINT AS mentions,
       max(severity) FILTER (event_date = start_date) AS opening_severity,
       max(severity) AS peak_severity,
       first(event_date ORDER BY severity DESC, event_date) AS peak_date,
       peak_severity > opening_severity AS escalated
FROM {{numbered_episodes}}
GROUP BY counterpart, action_geo, start_date

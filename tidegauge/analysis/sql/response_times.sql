WITH events AS {{scored_events}}
SELECT e.event_id, r.event_id AS reply_id, (r.event_date - e.event_date)::INT AS reply_days,
       r.severity > e.severity AS harsher
FROM events e
LEFT JOIN events r
    ON r.a1_country = e.a2_country AND r.a2_country = e.a1_country AND r.action_geo = e.action_geo
   AND r.event_date BETWEEN e.event_date + 1 AND e.event_date + 30
QUALIFY row_number() OVER (
    PARTITION BY e.event_id ORDER BY r.event_date, r.severity DESC, r.event_id) = 1

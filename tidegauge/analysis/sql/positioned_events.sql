-- The scored events whose coordinates are on the globe.
SELECT *, {{number value_text=action_lat}} AS lat, {{number value_text=action_long}} AS lon
FROM {{scored_events}}
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180

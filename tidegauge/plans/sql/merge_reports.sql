WITH kept AS {{kept_reports}}
SELECT * EXCLUDE (event_id) FROM {{merged_events event_store=kept}}

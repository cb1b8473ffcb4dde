WITH series_events AS {{profile_events}},
series_volume AS {{monthly_feed_volume}}
SELECT series AS profile_id, * EXCLUDE (series) FROM {{short_series_index}}

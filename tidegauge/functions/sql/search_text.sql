-- The text in which keywords are looked for.
lower(coalesce(action_geo, '') || ' ' || coalesce(source_url, ''))

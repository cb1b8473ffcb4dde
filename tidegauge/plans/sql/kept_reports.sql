-- The kept feed rows in the layout of the store.
WITH kept_text AS {{filter_reports}}
SELECT * FROM {{typed_reports text_reports=kept_text}}

WITH missed AS (
    SELECT *, regexp_replace({{search_text}}, '([ \x{00A0}_+-]|%20)+', ' ', 'g') AS loose,
           list_min(list_filter(
               {{keywords}}, lambda word: contains(loose, replace(word, '-', ' ')))) AS keyword
    FROM {{tested_reports}}
    WHERE hostile AND paired AND timely AND NOT located)
SELECT row_seq, m.file_date, keyword, e.reports IS NULL AS new_event
FROM missed m
LEFT JOIN {{merge_reports}} e
    ON e.sqldate = m.sqldate AND e.a1_country = m.a1_country AND e.a2_country = m.a2_country
   AND e.event_code IS NOT DISTINCT FROM m.event_code
   AND e.action_geo IS NOT DISTINCT FROM m.action_geo
WHERE keyword IS NOT NULL

WITH merged AS {{merge_reports}}
SELECT file_date, count(*) AS feed_rows,
       count(*) FILTER (hostile) AS after_hostile,
       count(*) FILTER (hostile AND paired) AS after_pair,
       count(*) FILTER (hostile AND paired AND located) AS after_keyword,
       count(*) FILTER (hostile AND paired AND located AND timely) AS after_lag,
       (SELECT count(*) FROM merged WHERE merged.file_date = t.file_date) AS new_events
FROM {{tested_reports}} t
GROUP BY file_date

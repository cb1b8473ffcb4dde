WITH dated AS (
    SELECT *, if(a1_country = 'CHN', a2_country, a1_country) AS counterpart,
           {{real_date value_text=sqldate}} AS event_date
    FROM {{filter_reports}})
SELECT counterpart, action_geo, start_date, max(event_date) AS end_date, count(*) AS reports,
       max(root_code) AS peak_code
FROM {{numbered_episodes}}
GROUP BY ALL

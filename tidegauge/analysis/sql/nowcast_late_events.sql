WITH monthly AS (
    SELECT counterpart, date_trunc('month', event_date)::DATE AS month,
           count(*) FILTER (date_diff('month', event_date, file_date) <= 0) AS known_events,
           count(*) AS final_events
    FROM {{scored_events}} GROUP BY ALL)
SELECT *, known_events * late_factor AS nowcast
FROM (SELECT *, coalesce((
          SELECT sum(s.final_events) / nullif(sum(s.known_events), 0) FROM monthly s
          WHERE s.counterpart = m.counterpart AND s.month <= m.month - INTERVAL 3 MONTH
      ), 1) AS late_factor
      FROM monthly m)

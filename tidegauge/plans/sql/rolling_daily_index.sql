WITH days AS {{daily_volume}},
windows AS (
    SELECT d.day AS window_end, count(e.event_id) AS events,
           (SELECT sum(volume) FROM days WHERE day BETWEEN d.day - 29 AND d.day)::BIGINT AS total,
           coalesce(sum(severity), 0) AS severity_sum, -avg(goldstein) AS inverted
    FROM days d LEFT JOIN {{scored_events}} e ON e.event_date BETWEEN d.day - 29 AND d.day
    WHERE d.volume > 0
    GROUP BY d.day),
rates AS (
    SELECT *, 0 AS series, 2019 AS base_year, window_end AS month,
           events / total AS event_rate, severity_sum / total AS severity_rate
    FROM windows)
SELECT *, 0.5 * idx_weighted + 0.3 * idx_count + 0.2 * idx_goldstein AS index_value
FROM (SELECT window_end, events, total AS volume, {{rebased measure=event_rate}} AS idx_count,
             {{rebased measure=severity_rate}} AS idx_weighted,
             {{rebased measure=inverted}} AS idx_goldstein
      FROM rates)

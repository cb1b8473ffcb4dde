WITH taken AS (
    SELECT *, row_number() OVER (ORDER BY month) AS step
    FROM {{rebuild_index}} WHERE index_value IS NOT NULL),
cells AS (
    SELECT step, counterpart, root_code, count(*) AS events,
           sum(0.5 * idx_weighted * severity / weighted_events + 0.3 * idx_count / conflict_events
               + coalesce(0.2 * idx_goldstein * goldstein / nullif(avg_goldstein, 0), 0)
                 / conflict_events) AS contribution
    FROM taken JOIN {{scored_events}} ON date_trunc('month', event_date) = month
    GROUP BY ALL)
SELECT month, counterpart, root_code, coalesce(c.events, 0) AS events,
       coalesce(c.contribution, 0) AS contribution,
       CASE WHEN step > 1 THEN coalesce(c.contribution, 0) - coalesce(p.contribution, 0) END
           AS delta
FROM cells c
FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM cells) p USING (step, counterpart, root_code)
JOIN taken USING (step)

SELECT month, counterpart, root_code, count(*) AS events, sum(severity) AS severity_sum,
       avg(goldstein) AS avg_goldstein, sum(num_mentions)::BIGINT AS mentions,
       count(DISTINCT action_geo) AS places
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month FROM {{scored_events}})
GROUP BY CUBE (month, counterpart, root_code)
HAVING count(*) > 0

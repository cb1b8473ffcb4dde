WITH grid AS (
    SELECT n AS view_id, NULL::DATE AS start_date, NULL::DATE AS end_date,
           (n // 441) / 20 AS w_weighted, (n // 21 % 21) / 20 AS w_count,
           (n % 21) / 20 AS w_goldstein
    FROM range(1, 9261) AS settings(n))
SELECT month, min(index_value) AS min_index, avg(index_value) AS mean_index,
       max(index_value) AS max_index,
       count(*) FILTER (category = 'Low') AS low_settings,
       count(*) FILTER (category = 'Medium') AS medium_settings,
       count(*) FILTER (category = 'High') AS high_settings,
       count(*) FILTER (category = 'Severe') AS severe_settings
FROM {{view_months view_requests=grid}}
GROUP BY month

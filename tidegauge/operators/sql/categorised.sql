-- The rows of `valued`, smoothed and categorised within each series.
SELECT *,
       avg(index_value) OVER (PARTITION BY series ORDER BY month ROWS 2 PRECEDING) AS index_smooth,
       CASE WHEN index_value < p25 - 1e-9 THEN 'Low' WHEN index_value < p75 - 1e-9 THEN 'Medium'
            WHEN index_value < p90 - 1e-9 THEN 'High' ELSE 'Severe' END AS category
FROM valued
JOIN (SELECT series, quantile_cont(index_value, 0.25) AS p25,
             quantile_cont(index_value, 0.75) AS p75, quantile_cont(index_value, 0.9) AS p90
      FROM valued GROUP BY series) USING (series)

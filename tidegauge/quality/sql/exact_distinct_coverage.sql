-- The true counts that the sketches estimate.
WITH acting AS (
    SELECT *, date_trunc('month', file_date)::DATE AS month, {{outlet}} AS outlet
    FROM feed_reports WHERE a1_country IS NOT NULL)
SELECT a1_country, month, count(*) AS feed_rows, count(DISTINCT source_url) AS articles,
       count(DISTINCT outlet) AS outlets, count(DISTINCT action_geo) AS places,
       (SELECT count(DISTINCT outlet) FROM acting b
        WHERE b.a1_country = a.a1_country AND b.month <= a.month) AS outlets_to_date
FROM acting a
GROUP BY a1_country, month

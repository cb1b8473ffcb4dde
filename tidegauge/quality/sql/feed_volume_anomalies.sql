WITH counts AS (SELECT file_date, count(*) AS n FROM feed_reports GROUP BY ALL),
days AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS day
    FROM counts),
compared AS (
    SELECT day AS file_date,
           coalesce((SELECT n FROM counts c WHERE c.file_date = day), 0) AS feed_rows,
           (SELECT median(n) FROM counts c
            WHERE day - c.file_date IN (7, 14, 21, 28, 35, 42, 49, 56)
            HAVING count(*) >= 4) AS usual_rows
    FROM days)
SELECT *, CASE WHEN feed_rows = 0 THEN 'absent' WHEN usual_rows IS NULL THEN 'unknown'
               WHEN 2 * feed_rows < usual_rows THEN 'low'
               WHEN feed_rows > 2 * usual_rows THEN 'high'
               ELSE 'normal' END AS flag
FROM compared

-- The volume of each month, counted in the feed.
SELECT date_trunc('month', file_date)::DATE AS month, count(*) AS feed_total
FROM feed_reports
GROUP BY ALL

WITH counts AS (
    SELECT a1_country, a2_country, file_date, count(*) AS n
    FROM feed_reports WHERE {{is_hostile}} GROUP BY ALL)
SELECT a1_country, a2_country, d.file_date,
       sum(if(d.file_date - p.file_date < 7, p.n, 0))::BIGINT AS recent,
       sum(if(d.file_date - p.file_date >= 7, p.n, 0))::BIGINT AS earlier
FROM counts d JOIN counts p USING (a1_country, a2_country)
WHERE d.file_date - p.file_date BETWEEN 0 AND 34
GROUP BY ALL
HAVING recent >= 10 AND 4 * recent >= 3 * earlier

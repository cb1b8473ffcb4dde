-- Every similar pair of outlets, of which MinHash may miss a few.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY outlet) AS carried
    FROM (SELECT DISTINCT {{outlet}} AS outlet, sqldate, action_geo FROM feed_reports)
    WHERE outlet IS NOT NULL AND sqldate IS NOT NULL AND action_geo IS NOT NULL
    QUALIFY carried >= 5)
SELECT a.outlet AS outlet_a, b.outlet AS outlet_b, count(*) AS shared_items,
       count(*) / (a.carried + b.carried - count(*)) AS similarity
FROM items a JOIN items b USING (sqldate, action_geo)
WHERE a.outlet < b.outlet
GROUP BY a.outlet, b.outlet, a.carried, b.carried
HAVING similarity >= 0.5

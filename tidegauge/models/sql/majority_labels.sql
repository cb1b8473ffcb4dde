-- The majority of the distinct verdicts on each feed row. Ties have no row.
SELECT row_seq, avg(relevant::INT) > 0.5 AS label
FROM (SELECT DISTINCT * FROM relevance_labels)
GROUP BY row_seq
HAVING avg(relevant::INT) <> 0.5

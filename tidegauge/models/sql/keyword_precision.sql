WITH judged AS (
    SELECT label, list_filter({{keywords}}, lambda word: contains({{search_text}}, word)) AS found
    FROM {{filter_reports}} JOIN {{majority_labels}} USING (row_seq))
SELECT keyword, count(label) AS labelled, avg(label::INT) AS relevant_share,
       count(label) FILTER (found = [keyword]) AS sole_labelled,
       avg(label::INT) FILTER (found = [keyword]) AS sole_relevant_share
FROM (SELECT unnest({{keywords}}) AS keyword) LEFT JOIN judged ON list_contains(found, keyword)
GROUP BY keyword

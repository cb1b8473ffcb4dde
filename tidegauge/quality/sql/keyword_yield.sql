WITH words AS (SELECT unnest({{keywords}}) AS keyword),
kept AS (
    SELECT *, list_filter({{keywords}}, lambda word: contains({{search_text}}, word)) AS found
    FROM {{filter_reports}}),
events AS (
    SELECT list_distinct(flatten(list(found))) AS found
    FROM kept GROUP BY sqldate, a1_country, a2_country, event_code, action_geo)
SELECT keyword, count(row_seq) AS matches,
       count(*) FILTER (contains(lower(action_geo), keyword)) AS in_place,
       count(*) FILTER (contains(lower(source_url), keyword)) AS in_url,
       count(*) FILTER (found = [keyword]) AS sole_matches,
       (SELECT count(*) FROM events WHERE events.found = [keyword]) AS events_lost
FROM words LEFT JOIN kept ON list_contains(found, keyword)
GROUP BY keyword

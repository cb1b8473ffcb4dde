WITH labelled AS (SELECT * FROM feed_reports JOIN {{majority_labels}} USING (row_seq)),
counted AS (
    SELECT word, count(*) FILTER (label) AS r, count(*) FILTER (NOT label) AS o,
           (SELECT count(*) FROM labelled WHERE label) AS all_r,
           (SELECT count(*) FROM labelled WHERE NOT label) AS all_o
    FROM (SELECT label,
                 unnest(list_distinct(regexp_extract_all({{search_text}}, '[a-z]{4,}'))) AS word
          FROM labelled)
    GROUP BY word),
best AS (
    SELECT word, r AS relevant_rows, o AS other_rows,
           ln((r + 0.5) / (all_r - r + 0.5)) - ln((o + 0.5) / (all_o - o + 0.5)) AS log_odds
    FROM counted
    WHERE r + o >= 5 AND NOT regexp_matches(word, array_to_string({{keywords}}, '|'))
    ORDER BY log_odds DESC, word
    LIMIT 100),
dropped AS (
    SELECT {{search_text}} AS searched FROM {{tested_reports}}
    WHERE hostile AND paired AND timely AND NOT located)
SELECT *, (SELECT count(*) FROM dropped WHERE contains(searched, word)) AS extra_reports FROM best

-- Every feed row with the outcome of each ingest test.
SELECT *,
       {{is_hostile}} IS TRUE AS hostile,
       list_has_any(
           [CASE WHEN a1_country = 'CHN' THEN a2_country END,
            CASE WHEN a2_country = 'CHN' THEN a1_country END],
           ['BRN', 'IDN', 'JPN', 'MYS', 'PHL', 'TWN', 'USA', 'VNM']) AS paired,
       regexp_matches({{search_text}}, array_to_string({{keywords}}, '|')) AS located,
       (file_date - {{real_date value_text=sqldate}} BETWEEN 0 AND 60) IS TRUE AS timely
FROM feed_reports

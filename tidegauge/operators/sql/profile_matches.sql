-- Every feed row with every watch profile whose tests it passes.
SELECT * FROM (
    SELECT r.*, p.profile_id, p.base_year, p.max_lag_days,
           r.file_date - {{real_date value_text=sqldate}} AS lag_days,
           list_filter(p.keywords, lambda word: contains({{search_text}}, lower(word)))[1]
               AS keyword
    FROM feed_reports r
    JOIN watch_profiles p ON p.focal IN (r.a1_country, r.a2_country)
    WHERE list_contains(p.root_codes, r.root_code)
      AND list_has_any(p.counterparts, [r.a1_country, r.a2_country]))
WHERE keyword IS NOT NULL AND lag_days BETWEEN 0 AND max_lag_days

-- Scored events between any two countries, with their unordered pair.
WITH worldwide AS (
    SELECT * FROM {{tested_reports}}
    WHERE hostile AND timely AND a1_country <> a2_country
      AND regexp_full_match(a1_country, '[A-Z]{3}') AND regexp_full_match(a2_country, '[A-Z]{3}')),
worldwide_typed AS {{typed_reports text_reports=worldwide}}
SELECT *, least(a1_country, a2_country) AS country_a, greatest(a1_country, a2_country) AS country_b
FROM {{scored_events event_store=worldwide_typed}}

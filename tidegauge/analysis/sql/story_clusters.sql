WITH RECURSIVE events AS MATERIALIZED {{scored_events}},
cited AS (
    SELECT DISTINCT event_id, source_url
    FROM (SELECT source_url, min(row_seq) OVER (
              PARTITION BY sqldate, a1_country, a2_country, event_code, action_geo) AS event_id
          FROM event_store)
    SEMI JOIN events USING (event_id)
    WHERE regexp_matches(lower(source_url), '(?s)^https?://.*/.')),
linked AS (
    SELECT DISTINCT a.event_id, b.event_id AS other FROM cited a JOIN cited b USING (source_url)),
reached(event_id, other) AS (
    SELECT event_id, event_id FROM events
    UNION
    SELECT r.event_id, l.other FROM reached r JOIN linked l ON l.event_id = r.other)
SELECT r.event_id, min(r.other) AS story_id, count(*) AS story_events,
       min(e.event_date) AS story_start, max(e.event_date) AS story_end
FROM reached r JOIN events e ON e.event_id = r.other
GROUP BY r.event_id

WITH labels(root_code, name) AS (VALUES
    ('13', 'Threaten'), ('14', 'Protest/Demand'), ('15', 'Force Posture'),
    ('16', 'Reduce Relations'), ('17', 'Coerce'), ('18', 'Assault'), ('19', 'Fight')),
stacked AS (
    SELECT month, unnest(range(13, 20))::VARCHAR AS root_code,
           unnest([code_13, code_14, code_15, code_16, code_17, code_18, code_19]) AS events
    FROM {{rebuild_index}})
SELECT month, root_code, root_code || ': ' || name AS label, events
FROM stacked JOIN labels USING (root_code)
WHERE root_code IN (SELECT root_code FROM {{scored_events}})

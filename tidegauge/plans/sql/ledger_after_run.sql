-- The ledger after a run on `run_date`.
WITH added AS (
    SELECT day::DATE AS file_date,
           (SELECT count(*) FROM feed_reports WHERE feed_reports.file_date = day) AS total_events
    FROM generate_series(DATE '2019-01-01', run_date - 1, INTERVAL 1 DAY) AS days(day)
    WHERE day NOT IN (SELECT day_ledger.file_date FROM day_ledger))
SELECT file_date, total_events, status, false AS is_new FROM {{first_entries}}
UNION ALL
SELECT file_date, total_events, if(total_events > 0, 'ok', 'missing'), true
FROM added
WHERE file_date < ALL (
    SELECT file_date FROM added WHERE total_events = 0 AND file_date >= run_date - 3)

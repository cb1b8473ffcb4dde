WITH days AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT file_date FROM event_store UNION SELECT file_date FROM day_ledger)),
facts AS (
    SELECT day,
           (SELECT arg_min(status, entry_seq) FROM day_ledger WHERE file_date = day) AS status,
           (SELECT count(DISTINCT (status, total_events)) FROM day_ledger WHERE file_date = day)
               AS claims,
           (SELECT count(*) FROM event_store WHERE file_date = day) AS filed
    FROM days)
SELECT date_trunc('month', day)::DATE AS month,
       count(*) FILTER (status = 'ok') AS ok_days,
       count(*) FILTER (status <> 'ok') AS missing_days,
       count(*) FILTER (claims = 0) AS unlogged_days,
       count(*) FILTER (claims > 1) AS conflicting_days,
       sum(filed)::BIGINT AS stored_rows,
       sum(if(status = 'ok', 0, filed))::BIGINT AS orphan_rows
FROM facts
GROUP BY ALL

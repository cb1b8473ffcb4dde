-- The index after a run on `run_date`.
WITH new_ledger AS (SELECT *, 0 AS entry_seq FROM {{ledger_after_run}}),
read_days AS (SELECT file_date FROM new_ledger WHERE is_new AND status = 'ok'),
new_store AS (
    SELECT * FROM event_store ANTI JOIN read_days USING (file_date)
    UNION ALL
    SELECT * FROM {{kept_reports}} SEMI JOIN read_days USING (file_date))
SELECT * FROM {{rebuild_index event_store=new_store day_ledger=new_ledger}}

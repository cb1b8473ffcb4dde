-- The ledger that a backfill without earlier state writes.
WITH no_entries AS (
    SELECT 0 AS entry_seq, NULL::DATE AS file_date, 0 AS total_events, '' AS status WHERE false)
SELECT *, 0 AS entry_seq FROM {{update_ledger day_ledger=no_entries}}

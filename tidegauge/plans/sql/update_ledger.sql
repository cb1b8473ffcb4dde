SELECT * FROM {{ledger_after_run run_date='2026-01-01'::DATE}}

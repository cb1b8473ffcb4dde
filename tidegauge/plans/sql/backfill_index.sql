WITH new_ledger AS {{first_ledger}},
new_store AS (SELECT * FROM {{kept_reports}} SEMI JOIN new_ledger USING (file_date))
SELECT * FROM {{rebuild_index event_store=new_store day_ledger=new_ledger}}

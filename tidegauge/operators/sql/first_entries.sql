-- The entry that stands for each day of the ledger.
SELECT * FROM day_ledger
QUALIFY row_number() OVER (PARTITION BY file_date ORDER BY entry_seq) = 1

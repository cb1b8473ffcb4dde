WITH parsed AS (SELECT * RENAME (line_id AS row_seq) FROM {{scan_feed_lines}})
SELECT * FROM {{index_after_run feed_reports=parsed run_date='2024-07-01'::DATE}}

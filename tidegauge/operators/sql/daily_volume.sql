-- The volume of each day whose file was read.
SELECT file_date AS day, total_events AS volume FROM {{first_entries}} WHERE status = 'ok'

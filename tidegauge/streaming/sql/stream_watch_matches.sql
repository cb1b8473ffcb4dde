SELECT profile_id, row_seq, file_date, lag_days::INT AS lag_days, keyword FROM {{profile_matches}}

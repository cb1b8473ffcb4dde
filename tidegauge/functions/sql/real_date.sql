-- The date that `value_text` writes in exactly eight digits, or null.
CASE WHEN regexp_full_match(value_text, '\d{8}') AND value_text NOT LIKE '0000%'
     THEN try_strptime(value_text, '%Y%m%d')::DATE END

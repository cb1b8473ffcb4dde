SELECT line_id, file_name,
       CASE WHEN file_date IS NULL THEN 'bad_file_name'
            WHEN blank THEN 'blank'
            WHEN len(fields) < 58 THEN 'too_few_fields'
            WHEN len(fields) > 58 THEN 'too_many_fields'
            WHEN {{real_date value_text=fields[2]}} IS NULL THEN 'bad_date'
            WHEN fields[31] IS NOT NULL AND {{number value_text=fields[31]}} IS NULL
                THEN 'bad_score'
            WHEN fields[32] IS NOT NULL AND {{number value_text=fields[32]}} IS NULL
                THEN 'bad_mentions'
       END AS reason,
       line
FROM {{split_lines}}
WHERE reason IS NOT NULL

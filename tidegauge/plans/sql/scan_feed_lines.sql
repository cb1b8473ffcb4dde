SELECT line_id, file_date, fields[2] AS sqldate, fields[8] AS a1_country, fields[18] AS a2_country,
       fields[27] AS event_code, fields[29] AS root_code, fields[31] AS goldstein,
       fields[32] AS num_mentions, fields[51] AS action_geo, fields[54] AS action_lat,
       fields[55] AS action_long, fields[58] AS source_url
FROM {{split_lines}}
WHERE file_date IS NOT NULL AND NOT blank

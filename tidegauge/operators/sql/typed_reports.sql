-- `text_reports` with score and mentions as numbers.
SELECT * REPLACE (
    {{number value_text=goldstein}} AS goldstein,
    coalesce(TRY_CAST(trunc({{number value_text=num_mentions}}) AS BIGINT), 1) AS num_mentions)
FROM text_reports

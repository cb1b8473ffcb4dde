-- Each distinct feed line with its file day and its fields, unquoted and with nulls recognised.
WITH bodies AS (
    SELECT DISTINCT *, regexp_replace(line, '\r$', '') AS body,
           regexp_extract(file_name, '^(\d{8})\.export\.CSV$', 1) AS stem
    FROM feed_lines),
unquoted AS (
    SELECT *, list_transform(
        regexp_extract_all(body || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS texts
    FROM bodies)
SELECT line_id, file_name, line, {{real_date value_text=stem}} AS file_date,
       regexp_full_match(body, ' *') AS blank,
       list_transform(texts, lambda field: CASE WHEN field NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
           '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
       ) THEN field END) AS fields
FROM unquoted

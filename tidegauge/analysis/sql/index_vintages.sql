WITH vintages AS (
    SELECT vintage, lag(vintage) OVER (ORDER BY vintage) AS before
    FROM (SELECT DISTINCT date_trunc('month', file_date)::DATE AS vintage FROM day_ledger)),
indices AS (
    SELECT vintage, before, known.*
    FROM vintages
    JOIN LATERAL (
        WITH store_then AS (SELECT * FROM event_store WHERE file_date <= last_day(vintage)),
        ledger_then AS (SELECT * FROM day_ledger WHERE file_date <= last_day(vintage))
        SELECT * FROM {{rebuild_index event_store=store_then day_ledger=ledger_then}}
    ) known ON true)
SELECT i.vintage, i.month, i.conflict_events, i.total_mentions, i.index_value, i.category,
       i.conflict_events - p.conflict_events AS added_events,
       i.category <> p.category AS category_changed
FROM indices i LEFT JOIN indices p ON p.vintage = i.before AND p.month = i.month

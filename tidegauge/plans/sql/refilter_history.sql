WITH revised_ledger AS {{first_ledger}},
revised_text AS (
    SELECT * FROM {{tested_reports}} SEMI JOIN revised_ledger USING (file_date)
    WHERE (hostile OR root_code = '20')
      AND paired AND 'USA' NOT IN (a1_country, a2_country)
      AND (located OR regexp_matches(
          {{search_text}}, replace(array_to_string({{keywords}}, '|'), ' ', '-')))
      AND file_date - {{real_date value_text=sqldate}} BETWEEN 0 AND 30),
revised_store AS {{typed_reports text_reports=revised_text}}
SELECT month, o.conflict_events AS old_events, n.conflict_events AS new_events,
       o.index_value AS old_index, n.index_value AS new_index,
       o.category AS old_category, n.category AS new_category
FROM {{backfill_index}} o
FULL JOIN {{rebuild_index event_store=revised_store day_ledger=revised_ledger}} n USING (month)

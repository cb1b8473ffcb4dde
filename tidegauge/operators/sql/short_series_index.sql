-- The same without the totals that only the published index carries.
SELECT * EXCLUDE (weighted_events, avg_goldstein, total_mentions, goldstein_inv)
FROM {{series_index}}

-- The volume of each month, from the ledger.
SELECT date_trunc('month', day)::DATE AS month, sum(volume)::BIGINT AS feed_total
FROM {{daily_volume}}
GROUP BY ALL

-- The monthly index for each `series` of `series_events`.
WITH components AS (
    SELECT *, {{rebased measure=events_per_100k}} AS idx_count,
              {{rebased measure=weighted_per_100k}} AS idx_weighted,
              {{rebased measure=goldstein_inv}} AS idx_goldstein
    FROM {{series_rates}}),
valued AS (
    SELECT *, 0.5 * idx_weighted + 0.3 * idx_count + 0.2 * idx_goldstein AS index_value
    FROM components)
SELECT * EXCLUDE (base_year, p25, p75, p90) FROM {{categorised}}

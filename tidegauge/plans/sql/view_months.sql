-- Every visit with every month of the index, under the visit's weights.
WITH scaled AS (
    SELECT * REPLACE (w_weighted / total AS w_weighted, w_count / total AS w_count,
                      w_goldstein / total AS w_goldstein),
           unnest((SELECT list(published) FROM {{rebuild_index}} published), recursive := true)
    FROM (SELECT *, coalesce(nullif(w_weighted + w_count + w_goldstein, 0), 1) AS total
          FROM view_requests)),
valued AS (
    SELECT * EXCLUDE (index_value, index_smooth, category), view_id AS series,
           w_weighted * idx_weighted + w_count * idx_count + w_goldstein * idx_goldstein
               AS index_value,
           start_date IS NULL OR end_date IS NULL OR month BETWEEN start_date AND end_date
               AS selected
    FROM scaled)
SELECT * FROM {{categorised}}

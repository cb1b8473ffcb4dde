WITH celled AS (
    SELECT *, year(event_date)::INT AS event_year, floor(4 * lat)::INT AS lat_cell,
           floor(4 * lon)::INT AS long_cell
    FROM {{positioned_events}})
SELECT event_year, lat_cell, long_cell, count(*) AS events, sum(severity) AS severity_sum,
       sum(num_mentions)::BIGINT AS mentions,
       count(*) / sum(count(*)) OVER (PARTITION BY event_year) AS share,
       first(counterpart ORDER BY of_counterpart DESC, counterpart) AS top_counterpart
FROM (SELECT *, count(*) OVER (PARTITION BY event_year, lat_cell, long_cell, counterpart)
                    AS of_counterpart
      FROM celled)
GROUP BY event_year, lat_cell, long_cell

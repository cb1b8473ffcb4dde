WITH RECURSIVE dense AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY event_year, lat_cell, long_cell) AS cell
    FROM {{hotspot_grid}}
    QUALIFY events >= 2 AND 5000 * events >= sum(events) OVER (PARTITION BY event_year)),
touching AS (
    SELECT a.cell, b.cell AS other FROM dense a JOIN dense b USING (event_year)
    WHERE abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.long_cell - b.long_cell) <= 1),
reached(cell, other) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT r.cell, t.other FROM reached r JOIN touching t ON t.cell = r.other)
SELECT event_year, arg_min(lat_cell, cell) AS lat_cell, arg_min(long_cell, cell) AS long_cell,
       count(*) AS cells, sum(events)::BIGINT AS events, sum(severity_sum) AS severity_sum,
       max(events) AS peak_events
FROM dense JOIN (SELECT cell, min(other) AS region FROM reached GROUP BY cell) USING (cell)
GROUP BY event_year, region

WITH named AS (
    SELECT action_geo, {{number value_text=action_lat}} AS lat,
           {{number value_text=action_long}} AS lon,
           list_min(list_filter({{keywords}}, lambda word: contains(lower(action_geo), word)))
               AS keyword
    FROM {{scored_events}}),
taken AS (
    SELECT *, abs(lat) <= 90 AND abs(lon) <= 180 AS placed FROM named WHERE keyword IS NOT NULL),
waters AS (SELECT median(lat) AS lat, median(lon) AS lon FROM taken WHERE placed),
places AS (
    SELECT action_geo, keyword, count(*) AS events,
           median(lat) FILTER (placed) AS latitude, median(lon) FILTER (placed) AS longitude
    FROM taken GROUP BY ALL)
SELECT places.*,
       if(latitude IS NULL, NULL, 2 * 6371 * asin(least(1, sqrt(
           sin(radians(latitude - lat) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(longitude - lon) / 2) ** 2))))
           AS distance_km,
       distance_km > 4000 AS namesake
FROM places, waters

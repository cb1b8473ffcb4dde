WITH placed AS {{positioned_events}}
SELECT a.event_id, count(*) AS neighbours, min(b.event_id) AS first_neighbour,
       sum(b.num_mentions)::BIGINT AS neighbour_mentions
FROM placed a JOIN placed b USING (a1_country, a2_country, root_code)
WHERE a.event_id <> b.event_id AND b.event_date BETWEEN a.event_date - 1 AND a.event_date + 1
  AND 2 * 6371 * asin(least(1, sqrt(
      sin(radians(a.lat - b.lat) / 2) ** 2
      + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) <= 25
GROUP BY a.event_id

SELECT m.message_id, m.user_id, m.zone_id, count(*) AS reactions, count(DISTINCT r.user_id) AS reactors,
       count(DISTINCT c.zone_id) AS zones_reached, count(*) FILTER (c.zone_id <> m.zone_id) AS outside_reactions,
       round(max(haversine_km(m.lat, m.lon, c.lat, c.lon)), 3) AS farthest_km
FROM log_messages m
JOIN log_rows r ON r.event_type = 'reaction' AND r.message_id = m.message_id
LEFT JOIN city_ranks c ON c.lat = r.lat AND c.lon = r.lon AND c.nearness = 1
GROUP BY m.message_id, m.user_id, m.zone_id

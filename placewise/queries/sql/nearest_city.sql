SELECT r.event_type, r.message_id, r.date, r.lat, r.lon, a.zone_id, a.distance_km,
       b.zone_id AS next_zone_id, b.distance_km AS next_distance_km
FROM log_rows r
JOIN city_ranks a ON a.lat = r.lat AND a.lon = r.lon AND a.nearness = 1
LEFT JOIN city_ranks b ON b.lat = r.lat AND b.lon = r.lon AND b.nearness = 2

SELECT r.*, c.zone_id, c.city, c.city_timezone, c.distance_km
FROM all_rows r
JOIN city_ranks c ON r.lat = c.lat AND r.lon = c.lon AND c.nearness = 1
WHERE r.is_known

SELECT a.user_id AS user_left, b.user_id AS user_right, a.zone_id, b.zone_id AS right_zone_id, a.city_timezone,
       haversine_km(a.lat, a.lon, b.lat, b.lon) AS distance_km
FROM last_location a
JOIN last_location b ON a.user_id <> b.user_id

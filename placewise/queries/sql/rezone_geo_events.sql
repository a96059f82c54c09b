SELECT zone_id AS old_zone_id, new_zone_id, count(*) AS events, count(DISTINCT user_id) AS users,
       min(date) AS first_date, max(date) AS last_date
FROM geo_events
JOIN (
    SELECT p.lat, p.lon, arg_min(c.id, (haversine_km(p.lat, p.lon, c.lat, c.lng), c.id)) AS new_zone_id
    FROM (SELECT DISTINCT lat, lon FROM geo_events) p JOIN merge_city_revision c ON true
    GROUP BY p.lat, p.lon
) USING (lat, lon)
GROUP BY zone_id, new_zone_id

-- The two nearest cities of each position.
SELECT p.lat, p.lon, c.id AS zone_id, c.city, c.timezone AS city_timezone,
       haversine_km(p.lat, p.lon, c.lat, c.lng) AS distance_km,
       row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY distance_km, c.id) AS nearness
FROM (SELECT DISTINCT lat, lon FROM all_rows WHERE is_located) p
JOIN city_dimension c ON true
QUALIFY nearness <= 2

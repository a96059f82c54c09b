SELECT id, city, lat, lng, timezone
FROM (
    SELECT id, city,
           TRY_CAST(replace(lat, ',', '.') AS DOUBLE) AS lat,
           TRY_CAST(replace(lng, ',', '.') AS DOUBLE) AS lng
    FROM cities
)
LEFT JOIN city_timezones USING (city)
WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180

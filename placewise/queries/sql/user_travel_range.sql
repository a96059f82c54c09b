WITH steps AS (
    SELECT *, lag(lat) OVER path AS from_lat, lag(lon) OVER path AS from_lon,
           avg(cos(radians(lat)) * cos(radians(lon))) OVER (PARTITION BY user_id) AS x,
           avg(cos(radians(lat)) * sin(radians(lon))) OVER (PARTITION BY user_id) AS y,
           avg(sin(radians(lat))) OVER (PARTITION BY user_id) AS z
    FROM sent_messages
    WINDOW path AS (PARTITION BY user_id ORDER BY message_no)
), centred AS (
    SELECT *, coalesce(haversine_km(from_lat, from_lon, lat, lon), 0) AS hop_km,
           degrees(atan2(z, sqrt(x * x + y * y))) AS centre_lat, degrees(atan2(y, x)) AS centre_lon
    FROM steps
)
SELECT user_id, count(*) AS messages, count(DISTINCT zone_id) AS zones, round(sum(hop_km), 3) AS path_km,
       round(max(hop_km), 3) AS longest_hop_km,
       round(sqrt(avg(pow(haversine_km(lat, lon, centre_lat, centre_lon), 2))), 3) AS gyration_km
FROM centred
GROUP BY user_id

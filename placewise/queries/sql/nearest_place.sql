SELECT message_id, user_id, zone_id, n.place_id, p.place, n.distance_m
FROM (
    SELECT message_id, user_id, zone_id, arg_min(id, (metres, id)) AS place_id, min(metres) AS distance_m
    FROM (
        SELECT m.message_id, m.user_id, m.zone_id, p.id,
               CAST(round(1000 * haversine_km(m.lat, m.lon, p.lat, p.lng)) AS BIGINT) AS metres
        FROM log_messages m
        LEFT JOIN (SELECT * FROM parse_decimal_comma WHERE abs(lat) <= 90 AND abs(lng) <= 180) p ON true
    )
    GROUP BY message_id, user_id, zone_id
) n
LEFT JOIN places p ON p.id = n.place_id

SELECT user_id, message_id, from_message_id, event_datetime, from_zone_id, zone_id,
       haversine_km(from_lat, from_lon, lat, lon) AS distance_km,
       (epoch_us(event_datetime) - epoch_us(from_time)) / 1e6 AS seconds
FROM (
    SELECT *, lag(message_id) OVER hops AS from_message_id, lag(zone_id) OVER hops AS from_zone_id,
           lag(lat) OVER hops AS from_lat, lag(lon) OVER hops AS from_lon, lag(event_datetime) OVER hops AS from_time
    FROM geocode_messages
    WHERE user_id IS NOT NULL AND event_datetime IS NOT NULL
    WINDOW hops AS (PARTITION BY user_id ORDER BY event_datetime, message_id NULLS FIRST)
)
WHERE distance_km > 100 AND (seconds = 0 OR distance_km / (seconds / 3600) > 1000)

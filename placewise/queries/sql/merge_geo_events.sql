SELECT event_type, user_id, message_id, event_datetime, lat, lon, zone_id, city, city_timezone, date
FROM ranked_copies WHERE precedence = 1
UNION ALL
SELECT event_type, user_id, NULL, event_datetime, lat, lon, zone_id, city, city_timezone, date
FROM zoned_rows WHERE event_type <> 'message'

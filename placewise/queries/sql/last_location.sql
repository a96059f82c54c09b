SELECT user_id, message_id, event_datetime, lat, lon, zone_id, city, city_timezone,
       timezone(city_timezone, timezone('UTC', event_datetime)) AS local_time
FROM log_messages
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_datetime DESC NULLS LAST, message_id DESC NULLS LAST) = 1

SELECT message_id, user_id, message_from, message_to, event_datetime, message, event_type, lat, lon, date,
       zone_id, city, city_timezone
FROM log_messages

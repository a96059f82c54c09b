SELECT event_type, user_id, message_id, event_datetime, lat, lon, date, message_from, message_to, message
FROM log_rows
WHERE event_type = 'message' AND is_located

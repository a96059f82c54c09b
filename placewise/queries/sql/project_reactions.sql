SELECT event_type, user_id, event_datetime, lat, lon, date FROM log_rows WHERE event_type = 'reaction' AND is_located

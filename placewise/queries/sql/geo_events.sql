SELECT event_type, user_id, CASE WHEN event_type = 'message' THEN message_id END AS message_id, event_datetime,
       lat, lon, zone_id, city, city_timezone, date
FROM log_events

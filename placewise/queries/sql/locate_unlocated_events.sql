SELECT r.event_type, r.user_id, r.event_datetime, r.date, w.message_id AS source_message_id,
       w.event_datetime AS source_datetime, w.lat, w.lon, w.zone_id
FROM (SELECT * FROM log_rows WHERE is_known AND NOT is_located) r
ASOF LEFT JOIN whereabouts w ON r.user_id = w.user_id AND r.event_datetime >= w.event_datetime

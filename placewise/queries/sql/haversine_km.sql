SELECT message_id, zone_id, distance_km FROM log_messages

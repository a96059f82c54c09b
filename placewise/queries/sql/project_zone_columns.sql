SELECT message_id, zone_id, city, city_timezone FROM log_messages

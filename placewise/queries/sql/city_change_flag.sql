SELECT user_id, date, event_datetime, message_id, city, city_changed FROM sent_messages

SELECT user_id, date, event_datetime, message_id, city, trip_id FROM sent_messages

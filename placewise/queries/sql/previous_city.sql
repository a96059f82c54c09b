SELECT user_id, date, event_datetime, message_id, city, previous_city FROM sent_messages

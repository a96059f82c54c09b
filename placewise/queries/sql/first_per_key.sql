SELECT user_id, date, event_datetime, message_id, city FROM sent_messages WHERE message_no = 1

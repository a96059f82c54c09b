-- One message per user and instant, for looking up where the user last was.
SELECT * FROM log_messages
WHERE user_id IS NOT NULL AND event_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, event_datetime ORDER BY message_id DESC NULLS LAST) = 1
